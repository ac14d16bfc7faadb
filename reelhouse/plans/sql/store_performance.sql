WITH r AS (SELECT store_key, count(*) AS n FROM fact_rental GROUP BY store_key),
     p AS (SELECT store_key, sum(payment_amount) AS revenue, count(*) AS n FROM fact_payment GROUP BY store_key)
SELECT s.store_id, l.city, l.country, coalesce(r.n, 0) AS total_rentals,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(22, 2)) AS total_revenue, coalesce(p.n, 0) AS total_payments,
       'Store ' || CAST(s.store_id AS VARCHAR) AS store_label
FROM dim_store s
LEFT JOIN dim_location l ON l.location_key = s.location_key
LEFT JOIN r ON r.store_key = s.store_key
LEFT JOIN p ON p.store_key = s.store_key
ORDER BY total_revenue DESC
