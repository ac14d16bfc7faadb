-- Every rental and payment row received, by month of last_update and by what became of it.
WITH rental_rows AS (
    SELECT r.*, row_number() OVER (
               PARTITION BY rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update) > 1 AS again
    FROM rental r
),
payment_rows AS (
    SELECT p.*, row_number() OVER (
               PARTITION BY payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update) > 1 AS again
    FROM payment p
),
outcomes AS (
    SELECT 'rental' AS table_name, r.last_update, NULL AS amount,
           CASE WHEN r.again THEN 'repeated'
                WHEN f.rental_id IS NULL THEN 'superseded'
                WHEN r.rental_date IS NULL THEN 'no_rental_date'
                WHEN r.inventory_id IS NULL OR r.inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'unknown_copy'
                WHEN r.rental_id NOT IN (SELECT rental_id FROM fact_rental) THEN 'unknown_film'
                ELSE 'loaded' END AS outcome
    FROM rental_rows r
    LEFT JOIN final_rental f
      ON f.rental_id = r.rental_id AND f.last_update IS NOT DISTINCT FROM r.last_update
     AND f.return_date IS NOT DISTINCT FROM r.return_date AND f.rental_date IS NOT DISTINCT FROM r.rental_date
     AND f.inventory_id IS NOT DISTINCT FROM r.inventory_id AND f.customer_id IS NOT DISTINCT FROM r.customer_id
     AND f.staff_id IS NOT DISTINCT FROM r.staff_id
    UNION ALL
    SELECT 'payment', p.last_update, coalesce(p.amount, 0),
           CASE WHEN p.again THEN 'repeated'
                WHEN k.payment_id IS NULL THEN 'resent'
                WHEN p.payment_id NOT IN (SELECT payment_id FROM fact_payment) THEN 'unmapped'
                ELSE 'loaded' END
    FROM payment_rows p
    LEFT JOIN kept_payment k
      ON k.payment_id = p.payment_id AND k.last_update IS NOT DISTINCT FROM p.last_update
     AND k.customer_id IS NOT DISTINCT FROM p.customer_id AND k.staff_id IS NOT DISTINCT FROM p.staff_id
     AND k.rental_id IS NOT DISTINCT FROM p.rental_id AND k.amount IS NOT DISTINCT FROM p.amount
     AND k.payment_date IS NOT DISTINCT FROM p.payment_date
)
SELECT table_name, CAST(date_trunc('month', last_update) AS DATE) AS month_start, outcome,
       count(*) AS row_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
FROM outcomes
GROUP BY ALL
