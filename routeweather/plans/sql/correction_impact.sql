WITH clean AS ({clean}),
ranked AS (
  SELECT *, rank() OVER (
    PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time
    ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST
  ) = 1 AS latest
  FROM clean
)
SELECT fl_date, origin, dest,
       count(*) FILTER (NOT latest) AS superseded,
       count(op_carrier_fl_num) AS qty_flights,
       count(op_carrier_fl_num) FILTER (latest) AS latest_qty_flights,
       sum(arr_delay) AS sum_delays_arrival,
       sum(arr_delay) FILTER (latest) AS latest_delays_arrival,
       sum(cancelled) AS sum_cancelled,
       sum(cancelled) FILTER (latest) AS latest_cancelled
FROM ranked
GROUP BY fl_date, origin, dest
HAVING count(*) FILTER (NOT latest) > 0
