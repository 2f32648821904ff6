WITH fact AS ({fact}),
pts AS (
  SELECT origin, pcpn_dep AS x, sum_delays_arrival / qty_flights AS y FROM fact
  WHERE pcpn_dep IS NOT NULL AND sum_delays_arrival IS NOT NULL AND qty_flights > 0
),
s AS (
  SELECT origin, count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
         avg(x) AS mx, avg(y) AS my
  FROM pts GROUP BY origin
)
SELECT o.origin, CAST(coalesce(s.n, 0) AS BIGINT) AS n,
       CASE WHEN s.n >= 2 AND s.vx > 0 THEN s.cxy / s.vx END AS slope,
       CASE WHEN s.n >= 2 AND s.vx > 0 THEN s.my - (s.cxy / s.vx) * s.mx END AS intercept,
       CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN s.cxy * s.cxy / (s.vx * s.vy) END AS r2
FROM (SELECT DISTINCT origin FROM fact) o LEFT JOIN s USING (origin)
