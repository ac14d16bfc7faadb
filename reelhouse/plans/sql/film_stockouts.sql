WITH held AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY film_id, store_id),
     away AS (SELECT film_key, store_key, inventory_id, rental_date_actual AS t0,
                     least(coalesce(return_date_actual, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS t1
              FROM fact_rental WHERE rental_date_actual < TIMESTAMP '2025-01-01'),
     edge AS (SELECT film_key, store_key, t0 AS t FROM away WHERE t1 > t0
              UNION SELECT film_key, store_key, t1 FROM away WHERE t1 > t0),
     span AS (SELECT film_key, store_key, t, lead(t) OVER (PARTITION BY film_key, store_key ORDER BY t) AS t_next FROM edge),
     busy AS (SELECT s.film_key, s.store_key, s.t, s.t_next, count(DISTINCT a.inventory_id) AS copies
              FROM span s JOIN away a ON a.film_key = s.film_key AND a.store_key = s.store_key AND a.t0 <= s.t AND a.t1 > s.t
              WHERE s.t_next IS NOT NULL GROUP BY ALL)
SELECT h.film_id, h.store_id, f.title, h.copies,
       (SELECT count(*) FROM away a WHERE a.film_key = f.film_key AND a.store_key = s.store_key) AS total_rentals,
       coalesce((SELECT sum(epoch_us(b.t_next) - epoch_us(b.t)) FROM busy b
                 WHERE b.film_key = f.film_key AND b.store_key = s.store_key AND b.copies = h.copies), 0) / 86400000000.0 AS sold_out_days
FROM held h JOIN dim_film f ON f.film_id = h.film_id JOIN dim_store s ON s.store_id = h.store_id
