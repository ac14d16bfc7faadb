SELECT 'dq_payment_rental_ref' AS rule_id, 'payment' AS table_name, payment_id AS record_id, 'rejected' AS action
FROM kept_payment p
WHERE p.rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
