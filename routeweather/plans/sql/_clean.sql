SELECT DISTINCT * FROM flight_records
WHERE fl_date BETWEEN DATE '2016-07-01' AND DATE '2017-06-30'
  AND origin IS NOT NULL AND dest IS NOT NULL
