WITH clean AS ({clean})
SELECT CAST(year(fl_date) AS INTEGER) AS year, CAST(month(fl_date) AS INTEGER) AS month,
       op_carrier AS carrier, CAST(count(*) AS BIGINT) AS flights,
       CAST(count_if(coalesce(arr_delay >= 15, false)) AS BIGINT) AS delayed,
       sum(carrier_delay) AS carrier_min, sum(weather_delay) AS weather_min, sum(nas_delay) AS nas_min,
       sum(security_delay) AS security_min, sum(late_aircraft_delay) AS late_aircraft_min
FROM clean GROUP BY 1, 2, 3
