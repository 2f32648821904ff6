WITH clean AS ({clean}),
d AS (SELECT fl_date, origin, dest, sum(arr_delay) AS s, count(op_carrier_fl_num) AS q FROM clean GROUP BY ALL)
SELECT a.origin, a.dest, a.fl_date, sum(b.s) AS delay7, CAST(sum(b.q) AS BIGINT) AS flights7,
       CASE WHEN sum(b.q) <> 0 THEN sum(b.s) / sum(b.q) END AS avg7
FROM d a JOIN d b ON a.origin = b.origin AND a.dest = b.dest
  AND b.fl_date BETWEEN a.fl_date - 6 AND a.fl_date
GROUP BY a.origin, a.dest, a.fl_date
