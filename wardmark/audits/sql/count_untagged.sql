SELECT count(lat) AS untagged FROM requests LEFT JOIN district_tags USING (sr_number) WHERE type IS NULL
