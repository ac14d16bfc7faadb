-- Issues of all eleven data-quality rules.
SELECT * FROM (
SELECT 'dq_rental_date' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'rejected' AS action
FROM final_rental WHERE rental_date IS NULL
) AS dq_rental_date_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_return_date' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'return_set_null' AS action
FROM final_rental WHERE return_date < rental_date
) AS dq_return_date_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_payment_amount' AS rule_id, 'payment' AS table_name, payment_id AS record_id, 'rejected' AS action
FROM kept_payment WHERE amount IS NULL OR amount <= 0
) AS dq_payment_amount_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_customer_ref' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'rejected' AS action
FROM final_rental WHERE customer_id NOT IN (SELECT customer_id FROM renter)
UNION ALL
SELECT 'dq_customer_ref', 'payment', payment_id, 'rejected'
FROM kept_payment WHERE customer_id NOT IN (SELECT customer_id FROM renter)
) AS dq_customer_ref_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_film_ref' AS rule_id, 'rental' AS table_name, r.rental_id AS record_id, 'rejected' AS action
FROM final_rental r
WHERE NOT EXISTS (
    SELECT 1 FROM inventory i JOIN film f ON f.film_id = i.film_id WHERE i.inventory_id = r.inventory_id
)
) AS dq_film_ref_issues
UNION ALL
SELECT * FROM (
SELECT DISTINCT 'dq_rental_rate' AS rule_id, 'film' AS table_name, film_id AS record_id, 'flagged' AS action
FROM film WHERE rental_rate IS NULL OR rental_rate <= 0
) AS dq_rental_rate_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_duplicate_payments' AS rule_id, 'payment' AS table_name, payment_id AS record_id, 'skipped' AS action
FROM payment GROUP BY payment_id HAVING count(*) > 1
) AS dq_duplicate_payments_issues
UNION ALL
SELECT * FROM (
SELECT DISTINCT 'dq_duplicate_rentals' AS rule_id, 'rental' AS table_name, rental_id AS record_id, 'skipped' AS action
FROM rental
GROUP BY rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
HAVING count(*) > 1
) AS dq_duplicate_rentals_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_email' AS rule_id, 'renter' AS table_name, customer_id AS record_id, 'set_null' AS action
FROM current_renter
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '^[^@ ]+@[^@ ]+\.[^@ ]+$')
) AS dq_email_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_film_category' AS rule_id, 'film' AS table_name, film_id AS record_id, 'defaulted' AS action
FROM film WHERE film_id NOT IN (SELECT film_id FROM primary_category)
) AS dq_film_category_issues
UNION ALL
SELECT * FROM (
SELECT 'dq_payment_rental_ref' AS rule_id, 'payment' AS table_name, payment_id AS record_id, 'rejected' AS action
FROM kept_payment p
WHERE p.rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
) AS dq_payment_rental_ref_issues
