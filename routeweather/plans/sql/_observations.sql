WITH good AS (
  SELECT response_id, sdate, fetched_at, CAST(body AS JSON) AS j
  FROM weather_responses
  WHERE body IS NOT NULL AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
), pos AS (
  SELECT response_id, sdate, fetched_at, j,
         unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS station_pos
  FROM good
), st AS (
  SELECT response_id, sdate, fetched_at, station_pos,
         json_extract(j, '$.data[' || station_pos || ']') AS s
  FROM pos
), meta AS (
  SELECT response_id, sdate, fetched_at, station_pos, s,
         CAST(json_extract(s, '$.meta.uid') AS BIGINT) AS uid,
         json_extract_string(s, '$.meta.name') AS name,
         json_extract_string(s, '$.meta.state') AS state,
         CAST(json_extract(s, '$.meta.ll[0]') AS DOUBLE) AS long,
         CAST(json_extract(s, '$.meta.ll[1]') AS DOUBLE) AS lat,
         CAST(json_extract(s, '$.meta.elev') AS DOUBLE) AS elev,
         split_part(list_filter(CAST(json_extract(s, '$.meta.sids') AS VARCHAR[]),
                                lambda x: regexp_matches(x, '^[^ ]+ 3$'))[1], ' ', 1) AS faa,
         CAST(coalesce(json_array_length(s, '$.data'), 0) AS BIGINT) AS n_days
  FROM st
), days AS (
  SELECT *, unnest(CASE WHEN n_days = 0 THEN [CAST(NULL AS BIGINT)] ELSE range(n_days) END) AS i
  FROM meta
  WHERE faa IS NOT NULL AND faa <> ''
), rows AS (
  SELECT uid, name, faa, state, long, lat, elev,
         CAST(sdate + CAST(coalesce(i, 0) AS INTEGER) AS DATE) AS date,
         CASE WHEN i IS NULL THEN NULL
              ELSE json_extract_string(s, '$.data[' || i || '][0]') END AS pcpn_raw,
         response_id, fetched_at, station_pos
  FROM days
)
SELECT uid, name, faa, state, long, lat, elev, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       pcpn_raw,
       CASE WHEN regexp_full_match(pcpn_raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(pcpn_raw AS DOUBLE) END AS pcpn,
       response_id
FROM rows
QUALIFY row_number() OVER (PARTITION BY uid, date
                           ORDER BY fetched_at DESC, response_id DESC, station_pos) = 1
