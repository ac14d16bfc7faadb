SELECT c.customer_id, c.full_name, count(*) AS total_rentals
FROM fact_rental r JOIN dim_customer c ON c.customer_key = r.customer_key
GROUP BY c.customer_id, c.full_name
ORDER BY total_rentals DESC, c.customer_id
LIMIT 10
