WITH clean AS ({clean}), obs AS ({observations}),
codes AS (SELECT origin AS faa FROM clean UNION SELECT dest FROM clean)
SELECT DISTINCT name, faa, state, long, lat, elev FROM obs WHERE faa IN (SELECT faa FROM codes)
