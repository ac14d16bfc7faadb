-- Rental fact loaded before 2024-07-01, with returns of final rows arriving later filled in.
WITH earlier AS (
    SELECT * FROM rental WHERE last_update < TIMESTAMP '2024-07-01 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY rental_id
        ORDER BY last_update DESC NULLS LAST, (return_date IS NOT NULL) DESC, return_date DESC NULLS LAST,
                 rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST, customer_id DESC NULLS LAST,
                 staff_id DESC NULLS LAST) = 1
), existing AS (
    SELECT r.rental_id,
           CAST(year(r.rental_date) * 10000 + month(r.rental_date) * 100 + day(r.rental_date) AS INTEGER) AS rental_date_key,
           c.customer_key, f.film_key, st.store_key, sf.staff_key, r.inventory_id,
           f.rental_duration AS expected_duration_days, r.rental_date AS rental_date_actual,
           r.return_date AS old_return
    FROM earlier r
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN dim_film f ON f.film_id = i.film_id
    LEFT JOIN dim_customer c ON c.customer_id = r.customer_id
    LEFT JOIN dim_store st ON st.store_id = i.store_id
    LEFT JOIN dim_staff sf ON sf.staff_id = r.staff_id
    WHERE r.rental_date IS NOT NULL
), returns AS (
    SELECT rental_id, return_date FROM final_rental
    WHERE last_update >= TIMESTAMP '2024-07-01 00:00:00' AND return_date IS NOT NULL
), merged AS (
    SELECT e.*, coalesce(x.return_date, e.old_return) AS ret
    FROM existing e LEFT JOIN returns x ON x.rental_id = e.rental_id
), measured AS (
    SELECT *, CAST(floor((epoch_us(ret) - epoch_us(rental_date_actual)) / 86400000000.0) AS INTEGER) AS dur FROM merged
)
SELECT rental_id, rental_date_key,
       CAST(year(ret) * 10000 + month(ret) * 100 + day(ret) AS INTEGER) AS return_date_key,
       customer_key, film_key, store_key, staff_key, inventory_id, dur AS rental_duration_days,
       expected_duration_days, dur > expected_duration_days AS is_late_return,
       CASE WHEN dur IS NULL THEN NULL ELSE greatest(dur - expected_duration_days, 0) END AS days_overdue,
       1 AS rental_count, rental_date_actual, ret AS return_date_actual
FROM measured
