SELECT l.country, l.city,
       CAST(CASE grouping(l.country, l.city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
       count(*) AS total_rentals, count(DISTINCT c.customer_id) AS distinct_customers
FROM fact_rental r
JOIN dim_customer c ON c.customer_key = r.customer_key
JOIN dim_location l ON l.location_key = c.location_key
GROUP BY ROLLUP (l.country, l.city)
