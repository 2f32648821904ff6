WITH good AS (
  SELECT response_id, sdate, CAST(body AS JSON) AS j
  FROM weather_responses
  WHERE body IS NOT NULL AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
), pos AS (
  SELECT response_id, sdate, j, unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS station_pos FROM good
), st AS (
  SELECT response_id, sdate, station_pos, json_extract(j, '$.data[' || station_pos || ']') AS s,
         CAST(coalesce(json_array_length(json_extract(j, '$.data[' || station_pos || ']'), '$.data'), 0) AS BIGINT) AS n
  FROM pos
), days AS (
  SELECT *, unnest(CASE WHEN n = 0 THEN [CAST(NULL AS BIGINT)] ELSE range(n) END) AS i FROM st
)
SELECT response_id, CAST(station_pos AS INTEGER) AS station_pos,
       CAST(json_extract(s, '$.meta.uid') AS BIGINT) AS uid,
       CAST(i AS INTEGER) AS i,
       CAST(sdate + CAST(coalesce(i, 0) AS INTEGER) AS DATE) AS date,
       CASE WHEN i IS NULL THEN NULL ELSE json_extract_string(s, '$.data[' || i || '][0]') END AS value
FROM days
