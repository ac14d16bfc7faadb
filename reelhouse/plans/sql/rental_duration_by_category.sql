-- Means rounded half away from zero: sign * floor((2 * |sum| * 100 + n) / (2 * n)) / 100.
SELECT category_name,
       CAST(CAST(sign(d) * ((2 * abs(d) * 100 + n) // (2 * n)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(20, 2)) AS avg_rental_duration_days,
       CAST(CAST(sign(o) * ((2 * abs(o) * 100 + n) // (2 * n)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(20, 2)) AS avg_days_overdue,
       n AS total_rentals
FROM (
    SELECT f.category_name, CAST(sum(r.rental_duration_days) AS BIGINT) AS d, CAST(sum(r.days_overdue) AS BIGINT) AS o,
           count(*) AS n
    FROM fact_rental r JOIN dim_film f ON f.film_key = r.film_key
    WHERE r.return_date_key IS NOT NULL
    GROUP BY f.category_name
) g
ORDER BY avg_rental_duration_days DESC
