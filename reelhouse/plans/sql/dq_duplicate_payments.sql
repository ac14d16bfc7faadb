SELECT 'dq_duplicate_payments' AS rule_id, 'payment' AS table_name, payment_id AS record_id, 'skipped' AS action
FROM payment GROUP BY payment_id HAVING count(*) > 1
