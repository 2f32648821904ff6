WITH clean AS ({clean})
SELECT CAST(isodow(fl_date) - 1 AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS flights,
       avg(arr_delay) AS avg_arr_delay, sum(cancelled) / count(*) AS cancel_rate,
       CAST(count_if(coalesce(arr_delay > 30, false)) AS BIGINT) AS delays_above_30
FROM clean GROUP BY 1
