WITH obs AS ({observations}),
st AS (SELECT uid, arg_max(faa, date) AS faa FROM obs GROUP BY uid),
cal AS (
  SELECT uid, faa, CAST(d AS DATE) AS date
  FROM st, generate_series(DATE '2016-07-01', DATE '2017-06-30', INTERVAL 1 DAY) AS t(d)
),
valued AS (SELECT DISTINCT uid, date FROM obs WHERE pcpn IS NOT NULL),
gaps AS (SELECT c.* FROM cal c ANTI JOIN valued v ON c.uid = v.uid AND c.date = v.date),
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY uid ORDER BY date) AS INTEGER) AS grp FROM gaps
)
SELECT uid, faa, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY uid, faa, grp
