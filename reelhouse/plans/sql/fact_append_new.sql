-- Payment fact loaded before 2024-07-01, then the later batch appended for unseen ids only.
WITH rental_keys AS (
    SELECT r.rental_id, f.film_key, st.store_key
    FROM final_rental r
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN dim_film f ON f.film_id = i.film_id
    LEFT JOIN dim_store st ON st.store_id = i.store_id
), parts AS (
    SELECT *, last_update < TIMESTAMP '2024-07-01 00:00:00' AS is_existing FROM payment
), kept AS (
    SELECT * FROM parts
    QUALIFY row_number() OVER (
        PARTITION BY is_existing, payment_id
        ORDER BY last_update NULLS FIRST, customer_id NULLS FIRST, staff_id NULLS FIRST, rental_id NULLS FIRST,
                 amount NULLS FIRST, payment_date NULLS FIRST) = 1
), facts AS (
    SELECT p.is_existing, p.payment_id,
           CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date) AS INTEGER) AS payment_date_key,
           c.customer_key, sf.staff_key, rk.store_key, p.rental_id, rk.film_key,
           CAST(coalesce(p.amount, 0) AS DECIMAL(12, 2)) AS payment_amount, 1 AS payment_count,
           p.payment_date AS payment_date_actual
    FROM kept p
    LEFT JOIN rental_keys rk ON rk.rental_id = p.rental_id
    LEFT JOIN dim_customer c ON c.customer_id = p.customer_id
    LEFT JOIN dim_staff sf ON sf.staff_id = p.staff_id
    WHERE c.customer_key IS NOT NULL AND sf.staff_key IS NOT NULL AND rk.film_key IS NOT NULL
      AND rk.store_key IS NOT NULL
)
SELECT * EXCLUDE (is_existing) FROM facts WHERE is_existing
UNION ALL
SELECT * EXCLUDE (is_existing) FROM facts
WHERE NOT is_existing AND payment_id NOT IN (SELECT payment_id FROM parts WHERE is_existing)
