WITH r AS (SELECT store_key, count(*) AS n FROM fact_rental GROUP BY store_key),
     p AS (SELECT store_key, sum(payment_amount) AS revenue FROM fact_payment GROUP BY store_key),
     s AS (
        SELECT l.country, l.city, coalesce(r.n, 0) AS rentals, coalesce(p.revenue, 0) AS revenue
        FROM dim_store st
        JOIN dim_location l ON l.location_key = st.location_key
        LEFT JOIN r ON r.store_key = st.store_key
        LEFT JOIN p ON p.store_key = st.store_key
     )
SELECT country, city,
       CAST(CASE grouping(country, city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
       count(*) AS store_count, CAST(sum(rentals) AS BIGINT) AS total_rentals,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue
FROM s
GROUP BY ROLLUP (country, city)
