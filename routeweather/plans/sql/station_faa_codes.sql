SELECT uid,
       split_part(list_filter(sids, lambda x: regexp_matches(x, '^[^ ]+ 3$'))[1], ' ', 1) AS faa,
       CAST(coalesce(len(list_filter(sids, lambda x: regexp_matches(x, '^[^ ]+ 3$'))), 0) AS INTEGER) AS n_codes
FROM weather_stations
