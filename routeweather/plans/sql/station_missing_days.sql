WITH obs AS ({observations})
SELECT uid, arg_max(faa, date) AS faa,
       CAST(count_if(coalesce(date BETWEEN DATE '2016-07-01' AND DATE '2017-06-30', false)) AS INTEGER) AS days_present,
       CAST(count_if(coalesce(date BETWEEN DATE '2016-07-01' AND DATE '2017-06-30' AND pcpn IS NOT NULL, false)) AS INTEGER) AS days_valued,
       CAST(count_if(coalesce(date BETWEEN DATE '2016-07-01' AND DATE '2017-06-30' AND pcpn IS NULL, false)) AS INTEGER) AS days_unvalued,
       CAST(365 - count_if(coalesce(date BETWEEN DATE '2016-07-01' AND DATE '2017-06-30', false)) AS INTEGER) AS days_absent
FROM obs GROUP BY uid
