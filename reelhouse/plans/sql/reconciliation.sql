WITH s AS (
    SELECT (SELECT count(DISTINCT rental_id) FROM rental) AS rental_count,
           (SELECT count(DISTINCT payment_id) FROM payment) AS payment_count,
           (SELECT coalesce(sum(coalesce(amount, 0)), 0) FROM kept_payment) AS payment_total
), w AS (
    SELECT (SELECT count(*) FROM fact_rental) AS rental_count,
           (SELECT count(*) FROM fact_payment) AS payment_count,
           (SELECT coalesce(sum(payment_amount), 0) FROM fact_payment) AS payment_total
)
SELECT 'rental_count' AS metric, CAST(s.rental_count AS DECIMAL(22, 2)) AS source_value,
       CAST(w.rental_count AS DECIMAL(22, 2)) AS warehouse_value,
       CAST(s.rental_count - w.rental_count AS DECIMAL(22, 2)) AS difference FROM s, w
UNION ALL
SELECT 'payment_count', CAST(s.payment_count AS DECIMAL(22, 2)), CAST(w.payment_count AS DECIMAL(22, 2)),
       CAST(s.payment_count - w.payment_count AS DECIMAL(22, 2)) FROM s, w
UNION ALL
SELECT 'payment_total', CAST(s.payment_total AS DECIMAL(22, 2)), CAST(w.payment_total AS DECIMAL(22, 2)),
       CAST(s.payment_total - w.payment_total AS DECIMAL(22, 2)) FROM s, w
