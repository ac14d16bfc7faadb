SELECT 'dq_film_category' AS rule_id, 'film' AS table_name, film_id AS record_id, 'defaulted' AS action
FROM film WHERE film_id NOT IN (SELECT film_id FROM primary_category)
