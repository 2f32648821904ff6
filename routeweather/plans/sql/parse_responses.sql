WITH r AS (
  SELECT response_id, http_status, body,
         CASE WHEN body IS NULL THEN 'missing'
              WHEN NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'invalid'
              WHEN json_type(CAST(body AS JSON), '$.data') = 'ARRAY' THEN 'ok'
              ELSE 'error' END AS status
  FROM weather_responses
)
SELECT response_id, http_status, status,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(CAST(body AS JSON), '$.data') AS INTEGER) END AS n_stations,
       CASE WHEN status = 'error' THEN json_extract_string(CAST(body AS JSON), '$.error') END AS message
FROM r
