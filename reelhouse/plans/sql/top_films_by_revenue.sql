SELECT f.title, f.category_name, CAST(sum(p.payment_amount) AS DECIMAL(22, 2)) AS total_revenue
FROM fact_payment p JOIN dim_film f ON f.film_key = p.film_key
GROUP BY f.title, f.category_name
ORDER BY total_revenue DESC, f.title, f.category_name
LIMIT 10
