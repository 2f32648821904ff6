WITH clean AS ({clean})
SELECT DISTINCT fl_date, CAST(year(fl_date) AS INTEGER) AS year, CAST(month(fl_date) AS INTEGER) AS month,
       CAST(day(fl_date) AS INTEGER) AS day, CAST(weekofyear(fl_date) AS INTEGER) AS week_of_year,
       CAST(isodow(fl_date) - 1 AS INTEGER) AS day_of_week
FROM clean
