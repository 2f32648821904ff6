WITH clean AS ({clean})
SELECT origin AS faa FROM clean UNION SELECT dest FROM clean
