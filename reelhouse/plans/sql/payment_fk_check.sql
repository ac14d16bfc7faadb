SELECT CAST(sum(CASE WHEN c.customer_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_customers,
       CAST(sum(CASE WHEN f.film_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_films,
       CAST(sum(CASE WHEN s.store_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_stores,
       CAST(sum(CASE WHEN st.staff_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_staff,
       CAST(sum(CASE WHEN d.date_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_payment_dates
FROM fact_payment p
LEFT JOIN dim_customer c ON c.customer_key = p.customer_key
LEFT JOIN dim_film f ON f.film_key = p.film_key
LEFT JOIN dim_store s ON s.store_key = p.store_key
LEFT JOIN dim_staff st ON st.staff_key = p.staff_key
LEFT JOIN dim_date d ON d.date_key = p.payment_date_key
