SELECT category_name, total_rentals, late_returns,
       CAST(CAST((2 * late_returns * 10000 + total_rentals) // (2 * total_rentals) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2))
           AS late_return_percentage
FROM (
    SELECT f.category_name, count(*) AS total_rentals, count(*) FILTER (WHERE r.is_late_return) AS late_returns
    FROM fact_rental r JOIN dim_film f ON f.film_key = r.film_key
    WHERE r.return_date_key IS NOT NULL
    GROUP BY f.category_name
) g
ORDER BY late_return_percentage DESC, late_returns DESC
