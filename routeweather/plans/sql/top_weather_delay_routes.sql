WITH fact AS ({fact}),
r AS (SELECT origin, dest, sum(sum_delays_weather) AS weather_delay, CAST(sum(qty_flights) AS BIGINT) AS flights
      FROM fact GROUP BY origin, dest HAVING sum(sum_delays_weather) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY weather_delay DESC, origin, dest) AS INTEGER) AS rank, origin, dest, weather_delay, flights
FROM r QUALIFY rank <= 10
