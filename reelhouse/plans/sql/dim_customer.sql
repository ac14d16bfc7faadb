-- One open, current version per customer.
SELECT row_number() OVER (ORDER BY r.customer_id) AS customer_key, r.customer_id, r.first_name, r.last_name,
       r.first_name || ' ' || r.last_name AS full_name, r.email,
       CASE WHEN m.location_key IS NULL THEN error('unmapped customer address') ELSE m.location_key END AS location_key,
       r.active = 1 AS active, CAST(r.create_date AS DATE) AS eff_start_date,
       CAST(NULL AS DATE) AS eff_end_date, TRUE AS is_current
FROM current_renter r LEFT JOIN location_map m ON m.address_id = r.address_id
