SELECT bbl, count(*) AS request_rows
FROM requests WHERE bbl IS NOT NULL
GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(bbl) FROM requests)
