WITH fact AS ({fact})
SELECT CAST(3 - grouping(year(fl_date)) - grouping(month(fl_date)) - grouping(origin) AS INTEGER) AS level,
       CAST(year(fl_date) AS INTEGER) AS year, CAST(month(fl_date) AS INTEGER) AS month, origin,
       CAST(count(*) AS BIGINT) AS route_days, CAST(sum(qty_flights) AS BIGINT) AS flights,
       sum(sum_delays_arrival) AS arrival_delay, sum(sum_cancelled) AS cancelled, avg(pcpn_dep) AS mean_pcpn_dep
FROM fact GROUP BY ROLLUP (year(fl_date), month(fl_date), origin)
