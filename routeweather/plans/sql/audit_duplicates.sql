SELECT *, count(*) AS count FROM flight_records GROUP BY ALL HAVING count(*) > 1
