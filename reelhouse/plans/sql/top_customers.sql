SELECT c.customer_id, c.full_name, l.city, l.country,
       CAST(sum(p.payment_amount) AS DECIMAL(22, 2)) AS total_spent, count(*) AS payment_count
FROM fact_payment p
JOIN dim_customer c ON c.customer_key = p.customer_key
LEFT JOIN dim_location l ON l.location_key = c.location_key
GROUP BY c.customer_id, c.full_name, l.city, l.country
ORDER BY total_spent DESC, payment_count DESC, c.customer_id, c.full_name, l.city, l.country
LIMIT 10
