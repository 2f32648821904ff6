WITH clean AS ({clean}), obs AS ({observations}),
precip AS (SELECT faa, date, CAST(sum(CAST(pcpn AS DECIMAL(28, 8))) AS DOUBLE) AS p FROM obs GROUP BY faa, date),
ends AS (
  SELECT origin AS faa, fl_date AS date, 1 AS dep, cancelled FROM clean
  UNION ALL SELECT dest, fl_date, 0, cancelled FROM clean
), t AS (
  SELECT faa, date, CAST(count_if(coalesce(dep = 1, false)) AS BIGINT) AS departures, CAST(count_if(coalesce(dep = 0, false)) AS BIGINT) AS arrivals,
         coalesce(sum(CASE WHEN dep = 1 THEN cancelled END), 0) AS cancelled_dep,
         coalesce(sum(CASE WHEN dep = 0 THEN cancelled END), 0) AS cancelled_arr
  FROM ends GROUP BY faa, date
)
SELECT t.*, precip.p AS pcpn FROM t LEFT JOIN precip USING (faa, date)
