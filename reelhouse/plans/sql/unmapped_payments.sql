SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date,
       customer_key IS NULL AS missing_customer, staff_key IS NULL AS missing_staff,
       film_key IS NULL AS missing_film, store_key IS NULL AS missing_store
FROM payment_mapping
WHERE customer_key IS NULL OR staff_key IS NULL OR film_key IS NULL OR store_key IS NULL
