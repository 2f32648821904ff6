WITH clean AS ({clean}), obs AS ({observations}),
precip AS (SELECT faa, date, CAST(sum(CAST(pcpn AS DECIMAL(28, 8))) AS DOUBLE) AS p FROM obs GROUP BY faa, date),
wet AS (SELECT faa, date, p, date - CAST(row_number() OVER (PARTITION BY faa ORDER BY date) AS INTEGER) AS grp
        FROM precip WHERE p > 0),
spells AS (SELECT faa, grp, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
                  sum(p) AS total_pcpn FROM wet GROUP BY faa, grp)
SELECT s.faa, s.start_date, s.end_date, s.days, s.total_pcpn,
       CAST(count(c.origin) AS BIGINT) AS flights, coalesce(sum(c.cancelled), 0) AS cancelled
FROM spells s LEFT JOIN clean c ON c.origin = s.faa AND c.fl_date BETWEEN s.start_date AND s.end_date
GROUP BY s.faa, s.start_date, s.end_date, s.days, s.total_pcpn
