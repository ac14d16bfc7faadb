SELECT row_number() OVER (ORDER BY v.customer_id, v.eff_start_date) AS customer_key, v.customer_id, v.first_name,
       v.last_name, v.first_name || ' ' || v.last_name AS full_name, v.email,
       CASE WHEN m.location_key IS NULL THEN error('unmapped customer address') ELSE m.location_key END AS location_key,
       v.active = 1 AS active, v.eff_start_date, v.eff_end_date, v.is_current
FROM customer_versions v LEFT JOIN location_map m ON m.address_id = v.address_id
