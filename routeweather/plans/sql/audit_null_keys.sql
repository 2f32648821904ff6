SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(coalesce(fl_date IS NULL OR origin IS NULL OR dest IS NULL, false)) AS BIGINT) AS n,
       CAST(count_if(coalesce(fl_date IS NULL, false)) AS BIGINT) AS n_fl_date,
       CAST(count_if(coalesce(origin IS NULL, false)) AS BIGINT) AS n_origin,
       CAST(count_if(coalesce(dest IS NULL, false)) AS BIGINT) AS n_dest
FROM flight_records
