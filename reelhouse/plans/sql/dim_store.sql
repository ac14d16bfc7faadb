SELECT row_number() OVER (ORDER BY s.store_id) AS store_key, s.store_id,
       CASE WHEN m.location_key IS NULL THEN error('unmapped store address') ELSE m.location_key END AS location_key,
       st.first_name || ' ' || st.last_name AS manager_name
FROM store s
LEFT JOIN location_map m ON m.address_id = s.address_id
LEFT JOIN staff st ON st.staff_id = s.manager_staff_id
