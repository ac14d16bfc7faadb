-- Profile of each raw source table.
SELECT 'film_language' AS table_name, count(*) AS row_count, count(DISTINCT language_id) AS distinct_ids,
       count(*) FILTER (WHERE language_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_language) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM film_language
UNION ALL
SELECT 'category' AS table_name, count(*) AS row_count, count(DISTINCT category_id) AS distinct_ids,
       count(*) FILTER (WHERE category_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM category
UNION ALL
SELECT 'city' AS table_name, count(*) AS row_count, count(DISTINCT city_id) AS distinct_ids,
       count(*) FILTER (WHERE city_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM city
UNION ALL
SELECT 'store' AS table_name, count(*) AS row_count, count(DISTINCT store_id) AS distinct_ids,
       count(*) FILTER (WHERE store_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM store
UNION ALL
SELECT 'staff' AS table_name, count(*) AS row_count, count(DISTINCT staff_id) AS distinct_ids,
       count(*) FILTER (WHERE staff_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM staff
UNION ALL
SELECT 'address' AS table_name, count(*) AS row_count, count(DISTINCT address_id) AS distinct_ids,
       count(*) FILTER (WHERE address_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM address) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM address
UNION ALL
SELECT 'renter' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_ids,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM renter) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM renter
UNION ALL
SELECT 'actor' AS table_name, count(*) AS row_count, count(DISTINCT actor_id) AS distinct_ids,
       count(*) FILTER (WHERE actor_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM actor) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM actor
UNION ALL
SELECT 'film' AS table_name, count(*) AS row_count, count(DISTINCT film_id) AS distinct_ids,
       count(*) FILTER (WHERE film_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM film
UNION ALL
SELECT 'film_actor' AS table_name, count(*) AS row_count, count(DISTINCT actor_id) AS distinct_ids,
       count(*) FILTER (WHERE actor_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_actor) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM film_actor
UNION ALL
SELECT 'inventory' AS table_name, count(*) AS row_count, count(DISTINCT inventory_id) AS distinct_ids,
       count(*) FILTER (WHERE inventory_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM inventory
UNION ALL
SELECT 'rental' AS table_name, count(*) AS row_count, count(DISTINCT rental_id) AS distinct_ids,
       count(*) FILTER (WHERE rental_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM rental
UNION ALL
SELECT 'payment' AS table_name, count(*) AS row_count, count(DISTINCT payment_id) AS distinct_ids,
       count(*) FILTER (WHERE payment_id IS NULL) AS null_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment) d) AS repeated_rows,
       min(last_update) AS last_update_min, max(last_update) AS last_update_max
FROM payment
