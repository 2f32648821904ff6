WITH clean AS ({clean})
SELECT fl_date, origin, dest,
       sum(arr_delay) AS sum_delays_arrival,
       sum(weather_delay) AS sum_delays_weather,
       CAST(count(op_carrier_fl_num) AS BIGINT) AS qty_flights,
       sum(crs_elapsed_time) AS scheduled_el_time,
       sum(actual_elapsed_time) AS actual_el_time,
       sum(actual_elapsed_time) / nullif(sum(crs_elapsed_time), 0) AS actual_vs_sch_time,
       sum(cancelled) AS sum_cancelled,
       sum(diverted) AS sum_diverted,
       CAST(count_if(coalesce(arr_delay > 30, false)) AS BIGINT) AS delays_above_30,
       CAST(count_if(coalesce(actual_elapsed_time / nullif(crs_elapsed_time, 0) > 1.15, false)) AS BIGINT) AS delays_above_15perc,
       CAST(count_if(coalesce(cancellation_code = 'B', false)) AS BIGINT) AS count_weather_canc
FROM clean
GROUP BY fl_date, origin, dest
