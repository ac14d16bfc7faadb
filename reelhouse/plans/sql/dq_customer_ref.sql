SELECT 'dq_customer_ref' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'rejected' AS action
FROM final_rental WHERE customer_id NOT IN (SELECT customer_id FROM renter)
UNION ALL
SELECT 'dq_customer_ref', 'payment', payment_id, 'rejected'
FROM kept_payment WHERE customer_id NOT IN (SELECT customer_id FROM renter)
