WITH good AS (
  SELECT response_id, CAST(body AS JSON) AS j
  FROM weather_responses
  WHERE body IS NOT NULL AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
), pos AS (
  SELECT response_id, j, unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS position FROM good
), st AS (
  SELECT response_id, position, json_extract(j, '$.data[' || position || ']') AS s FROM pos
)
SELECT response_id, CAST(position AS INTEGER) AS position,
       CAST(json_extract(s, '$.meta.uid') AS BIGINT) AS uid,
       json_extract_string(s, '$.meta.name') AS name,
       json_extract_string(s, '$.meta.state') AS state,
       CAST(json_extract(s, '$.meta.elev') AS DOUBLE) AS elev,
       CAST(json_extract(s, '$.meta.ll') AS DOUBLE[]) AS ll,
       CAST(json_extract(s, '$.meta.sids') AS VARCHAR[]) AS sids,
       coalesce(array_to_string(CAST(json_extract(s, '$.meta.sids') AS VARCHAR[]), ', '), '') AS sids_text,
       CAST(coalesce(json_array_length(s, '$.data'), 0) AS INTEGER) AS n_days
FROM st
