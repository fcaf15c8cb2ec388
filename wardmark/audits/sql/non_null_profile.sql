SELECT column_name, (row_number() OVER () - 1)::INT AS column_no, non_null,
       (SELECT count(*) FROM requests) AS total_rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM requests) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
