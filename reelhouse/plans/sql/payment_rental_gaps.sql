WITH gaps AS (
    SELECT store_key, rental_date_actual AS t, 1 AS unpaid, 0 AS early, 0.00 AS amount
    FROM fact_rental r WHERE NOT EXISTS (SELECT 1 FROM fact_payment p WHERE p.rental_id = r.rental_id)
    UNION ALL
    SELECT p.store_key, p.payment_date_actual, 0, 1, p.payment_amount
    FROM fact_payment p JOIN fact_rental r ON r.rental_id = p.rental_id WHERE r.return_date_actual IS NULL)
SELECT s.store_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month_number,
       CAST(sum(unpaid) AS BIGINT) AS unpaid_rentals, CAST(sum(early) AS BIGINT) AS open_rental_payments,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS open_rental_amount
FROM gaps JOIN dim_store s ON s.store_key = gaps.store_key
GROUP BY ALL
