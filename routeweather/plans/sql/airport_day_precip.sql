WITH obs AS ({observations})
SELECT faa, date, CAST(sum(CAST(pcpn AS DECIMAL(28, 8))) AS DOUBLE) AS cumulative_pcpn
FROM obs GROUP BY faa, date
