WITH r AS (SELECT store_key, count(*) AS n FROM fact_rental GROUP BY store_key),
     p AS (SELECT store_key, sum(payment_amount) AS revenue, count(*) AS n FROM fact_payment GROUP BY store_key)
SELECT d.store_id, coalesce(r.n, 0) AS total_rentals, coalesce(p.n, 0) AS total_payments,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(22, 2)) AS total_revenue
FROM dim_store d
LEFT JOIN r ON r.store_key = d.store_key
LEFT JOIN p ON p.store_key = d.store_key
