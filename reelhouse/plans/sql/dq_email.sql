SELECT 'dq_email' AS rule_id, 'renter' AS table_name, customer_id AS record_id, 'set_null' AS action
FROM current_renter
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '^[^@ ]+@[^@ ]+\.[^@ ]+$')
