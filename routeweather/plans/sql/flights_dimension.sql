WITH clean AS ({clean})
SELECT op_carrier AS carrier, op_carrier_fl_num AS fl_num, origin, dest, crs_dep_time, crs_arr_time,
       CAST(isodow(fl_date) - 1 AS INTEGER) AS weekday,
       min(fl_date) AS first_flight_in_ds, max(fl_date) AS last_flight_in_ds
FROM clean GROUP BY ALL
