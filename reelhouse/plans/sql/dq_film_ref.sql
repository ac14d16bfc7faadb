SELECT 'dq_film_ref' AS rule_id, 'rental' AS table_name, r.rental_id AS record_id, 'rejected' AS action
FROM final_rental r
WHERE NOT EXISTS (
    SELECT 1 FROM inventory i JOIN film f ON f.film_id = i.film_id WHERE i.inventory_id = r.inventory_id
)
