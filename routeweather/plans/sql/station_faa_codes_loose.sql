WITH s AS (
  SELECT uid,
         regexp_extract(coalesce(array_to_string(sids, ', '), ''), '([A-Za-z0-9_]+)\s+3', 1) AS faa_loose,
         nullif(split_part(list_filter(sids, lambda x: regexp_matches(x, '^[^ ]+ 3$'))[1], ' ', 1), '') AS faa_exact
  FROM weather_stations
)
SELECT uid, faa_loose, faa_exact, faa_loose <> coalesce(faa_exact, '') AS differs FROM s
