SELECT f.category_name, CAST(sum(p.payment_amount) AS DECIMAL(22, 2)) AS total_revenue, count(*) AS payment_count
FROM fact_payment p JOIN dim_film f ON f.film_key = p.film_key
GROUP BY f.category_name
ORDER BY total_revenue DESC
