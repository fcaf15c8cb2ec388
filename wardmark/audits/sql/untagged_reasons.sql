SELECT sr_number, CASE
    WHEN sr_number NOT IN (SELECT sr_number FROM located_requests) THEN 'no_point'
    WHEN sr_number NOT IN (SELECT sr_number FROM tagged_requests) THEN 'outside'
    WHEN closed_date IS NULL THEN 'open'
    ELSE 'missed'
END AS reason, created_date
FROM lifetimes ANTI JOIN sound_tags USING (sr_number)
