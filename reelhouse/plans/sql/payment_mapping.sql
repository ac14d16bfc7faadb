-- Kept payments with customer, staff, film and store keys (any may be NULL).
SELECT p.*, rk.film_key, rk.store_key, c.customer_key, sf.staff_key
FROM kept_payment p
LEFT JOIN (
    SELECT r.rental_id, f.film_key, st.store_key
    FROM final_rental r
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN dim_film f ON f.film_id = i.film_id
    LEFT JOIN dim_store st ON st.store_id = i.store_id
) rk ON rk.rental_id = p.rental_id
LEFT JOIN dim_customer c ON c.customer_id = p.customer_id
LEFT JOIN dim_staff sf ON sf.staff_id = p.staff_id
