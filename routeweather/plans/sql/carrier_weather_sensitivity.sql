WITH clean AS ({clean}), obs AS ({observations}),
precip AS (SELECT faa, date, CAST(sum(CAST(pcpn AS DECIMAL(28, 8))) AS DOUBLE) AS p FROM obs GROUP BY faa, date),
f AS (SELECT c.*, p.p AS dep_pcpn FROM clean c JOIN precip p ON p.faa = c.origin AND p.date = c.fl_date
      WHERE p.p IS NOT NULL)
SELECT op_carrier AS carrier, CAST(count_if(coalesce(dep_pcpn > 0, false)) AS BIGINT) AS wet_flights,
       CAST(count_if(coalesce(dep_pcpn = 0, false)) AS BIGINT) AS dry_flights,
       avg(CASE WHEN dep_pcpn > 0 THEN arr_delay END) AS wet_avg_arr_delay,
       avg(CASE WHEN dep_pcpn = 0 THEN arr_delay END) AS dry_avg_arr_delay,
       avg(CASE WHEN dep_pcpn > 0 THEN arr_delay END) - avg(CASE WHEN dep_pcpn = 0 THEN arr_delay END) AS uplift
FROM f GROUP BY 1
