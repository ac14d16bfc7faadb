SELECT f.category_name, CAST(p.payment_date_key // 10000 AS INTEGER) AS year,
       CAST((p.payment_date_key // 100) % 100 AS INTEGER) AS month_number,
       CAST(sum(p.payment_amount) AS DECIMAL(22, 2)) AS total_revenue, count(*) AS payment_count
FROM fact_payment p JOIN dim_film f ON f.film_key = p.film_key
GROUP BY 1, 2, 3
