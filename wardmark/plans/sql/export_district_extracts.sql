SELECT DISTINCT type, geoid, sr_number, created_date, closed_date,
       nullif(agency, '') AS agency,
       nullif(customer_ct, '') AS customer_ct,
       nullif(customer_descriptor, '') AS customer_descriptor,
       nullif(resolution_desc, '') AS resolution_desc
FROM sound_tags JOIN requests USING (sr_number)
