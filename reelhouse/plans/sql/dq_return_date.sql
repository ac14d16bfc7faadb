SELECT 'dq_return_date' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'return_set_null' AS action
FROM final_rental WHERE return_date < rental_date
