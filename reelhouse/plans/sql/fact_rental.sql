SELECT rental_id, rental_date_key, return_date_key, customer_key, film_key, store_key, staff_key, inventory_id,
       rental_duration_days, expected_duration_days,
       rental_duration_days > expected_duration_days AS is_late_return,
       CASE WHEN rental_duration_days IS NULL THEN NULL
            ELSE greatest(rental_duration_days - expected_duration_days, 0) END AS days_overdue,
       1 AS rental_count, rental_date_actual, return_date_actual
FROM (
    SELECT r.rental_id,
           CAST(year(r.rental_date) * 10000 + month(r.rental_date) * 100 + day(r.rental_date) AS INTEGER) AS rental_date_key,
           CAST(year(r.return_date) * 10000 + month(r.return_date) * 100 + day(r.return_date) AS INTEGER) AS return_date_key,
           CASE WHEN c.customer_key IS NULL THEN error('unmapped rental customer') ELSE c.customer_key END AS customer_key,
           f.film_key,
           CASE WHEN st.store_key IS NULL THEN error('unmapped rental store') ELSE st.store_key END AS store_key,
           CASE WHEN sf.staff_key IS NULL THEN error('unmapped rental staff') ELSE sf.staff_key END AS staff_key,
           r.inventory_id,
           CAST(floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0) AS INTEGER) AS rental_duration_days,
           f.rental_duration AS expected_duration_days,
           r.rental_date AS rental_date_actual, r.return_date AS return_date_actual
    FROM final_rental r
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN dim_film f ON f.film_id = i.film_id
    LEFT JOIN dim_customer c ON c.customer_id = r.customer_id
    LEFT JOIN dim_store st ON st.store_id = i.store_id
    LEFT JOIN dim_staff sf ON sf.staff_id = r.staff_id
    WHERE r.rental_date IS NOT NULL
) x
