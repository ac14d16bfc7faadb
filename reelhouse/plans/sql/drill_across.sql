WITH r AS (SELECT customer_key, count(*) AS n FROM fact_rental GROUP BY customer_key),
     p AS (SELECT customer_key, sum(payment_amount) AS revenue, count(*) AS n FROM fact_payment GROUP BY customer_key)
SELECT c.customer_id, coalesce(r.n, 0) AS total_rentals, coalesce(p.n, 0) AS total_payments,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(22, 2)) AS total_revenue
FROM dim_customer c
LEFT JOIN r ON r.customer_key = c.customer_key
LEFT JOIN p ON p.customer_key = c.customer_key
