SELECT 'dq_rental_date' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'rejected' AS action
FROM final_rental WHERE rental_date IS NULL
