SELECT DISTINCT 'dq_rental_rate' AS rule_id, 'film' AS table_name, film_id AS record_id, 'flagged' AS action
FROM film WHERE rental_rate IS NULL OR rental_rate <= 0
