WITH early_customer AS (SELECT DISTINCT customer_id FROM renter WHERE last_update < TIMESTAMP '2024-07-01'),
     early_film AS (SELECT DISTINCT film_id FROM film WHERE last_update < TIMESTAMP '2024-07-01'),
     c AS (SELECT customer_key AS old_key, customer_id,
                  row_number() OVER (ORDER BY customer_id NOT IN (FROM early_customer), customer_id) AS customer_key FROM dim_customer),
     f AS (SELECT film_key AS old_key, film_id,
                  row_number() OVER (ORDER BY film_id NOT IN (FROM early_film), film_id) AS film_key FROM dim_film),
     e AS (SELECT 'rental' AS fact, rental_id AS event_id, customer_key, film_key, store_key, staff_key FROM fact_rental
           UNION ALL SELECT 'payment', payment_id, customer_key, film_key, store_key, staff_key FROM fact_payment)
SELECT e.fact, e.event_id, c.customer_id, c.customer_key, f.film_id, f.film_key, s.store_id, t.staff_id
FROM e JOIN c ON c.old_key = e.customer_key JOIN f ON f.old_key = e.film_key
JOIN dim_store s ON s.store_key = e.store_key JOIN dim_staff t ON t.staff_key = e.staff_key
