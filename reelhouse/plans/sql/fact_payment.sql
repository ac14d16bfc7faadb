SELECT payment_id,
       CAST(year(payment_date) * 10000 + month(payment_date) * 100 + day(payment_date) AS INTEGER) AS payment_date_key,
       customer_key, staff_key, store_key, rental_id, film_key,
       CAST(coalesce(amount, 0) AS DECIMAL(12, 2)) AS payment_amount, 1 AS payment_count,
       payment_date AS payment_date_actual
FROM payment_mapping
WHERE customer_key IS NOT NULL AND staff_key IS NOT NULL AND film_key IS NOT NULL AND store_key IS NOT NULL
