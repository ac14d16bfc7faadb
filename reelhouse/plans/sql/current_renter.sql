-- Each customer's row with the greatest last_update (ties broken by the whole row).
SELECT * FROM renter
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY last_update DESC NULLS LAST, store_id DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, email DESC NULLS LAST, address_id DESC NULLS LAST,
             active DESC NULLS LAST, create_date DESC NULLS LAST) = 1
