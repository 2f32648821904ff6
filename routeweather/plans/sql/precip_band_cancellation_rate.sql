WITH clean AS ({clean}), obs AS ({observations}),
precip AS (SELECT faa, date, CAST(sum(CAST(pcpn AS DECIMAL(28, 8))) AS DOUBLE) AS p FROM obs GROUP BY faa, date),
f AS (SELECT c.*, p.p AS dep_pcpn FROM clean c JOIN precip p ON p.faa = c.origin AND p.date = c.fl_date)
SELECT CASE WHEN dep_pcpn IS NULL THEN 'unknown' WHEN dep_pcpn = 0 THEN 'none' WHEN dep_pcpn < 0.10 THEN 'light'
            WHEN dep_pcpn < 0.50 THEN 'moderate' ELSE 'heavy' END AS band,
       CAST(count(*) AS BIGINT) AS flights, sum(cancelled) AS cancelled, sum(cancelled) / count(*) AS cancel_rate,
       CAST(count_if(coalesce(cancellation_code = 'B', false)) AS BIGINT) AS weather_cancels
FROM f GROUP BY 1
