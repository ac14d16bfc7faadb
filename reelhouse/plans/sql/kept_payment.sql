-- Each payment's earliest delivery; ties by the whole row.
SELECT * FROM payment
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY last_update NULLS FIRST, customer_id NULLS FIRST, staff_id NULLS FIRST, rental_id NULLS FIRST,
             amount NULLS FIRST, payment_date NULLS FIRST) = 1
