SELECT row_number() OVER (ORDER BY s.staff_id) AS staff_key, s.staff_id, s.first_name, s.last_name,
       s.first_name || ' ' || s.last_name AS full_name, s.email,
       CASE WHEN ds.store_key IS NULL THEN error('unmapped staff store') ELSE ds.store_key END AS store_key,
       s.active = 1 AS active
FROM staff s LEFT JOIN dim_store ds ON ds.store_id = s.store_id
