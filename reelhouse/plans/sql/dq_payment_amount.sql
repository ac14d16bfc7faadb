SELECT 'dq_payment_amount' AS rule_id, 'payment' AS table_name, payment_id AS record_id, 'rejected' AS action
FROM kept_payment WHERE amount IS NULL OR amount <= 0
