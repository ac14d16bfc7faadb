SELECT DISTINCT 'dq_duplicate_rentals' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'skipped' AS action
FROM rental
GROUP BY rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
HAVING count(*) > 1
