-- Each rental's final row: latest last_update, then returned, then later return; ties by the whole row.
SELECT * FROM rental
QUALIFY row_number() OVER (
    PARTITION BY rental_id
    ORDER BY last_update DESC NULLS LAST, (return_date IS NOT NULL) DESC, return_date DESC NULLS LAST,
             rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST, customer_id DESC NULLS LAST,
             staff_id DESC NULLS LAST) = 1
