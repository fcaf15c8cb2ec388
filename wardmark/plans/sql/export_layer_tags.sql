SELECT year(closed_date) || '-' || month(closed_date) AS period, sr_number, type, geoid
FROM tagged_requests
WHERE type = 'EBC' AND closed_date IS NOT NULL
