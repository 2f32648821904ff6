WITH clean AS ({clean}), obs AS ({observations}), fact AS ({fact}),
codes AS (SELECT origin AS faa FROM clean UNION SELECT dest FROM clean),
states AS (SELECT DISTINCT faa, state FROM obs WHERE faa IN (SELECT faa FROM codes) AND state IS NOT NULL)
SELECT s.state, f.fl_date, CAST(count(*) AS BIGINT) AS route_days, CAST(sum(qty_flights) AS BIGINT) AS flights,
       sum(sum_delays_weather) AS weather_delay, avg(pcpn_dep) AS mean_pcpn_dep
FROM fact f JOIN states s ON s.faa = f.origin GROUP BY s.state, f.fl_date
