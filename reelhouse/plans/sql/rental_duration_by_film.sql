SELECT film_id, title,
       CAST(CAST(sign(d) * ((2 * abs(d) * 100 + n) // (2 * n)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(20, 2)) AS avg_rental_duration_days,
       n AS returned_rentals
FROM (
    SELECT f.film_id, f.title, CAST(sum(r.rental_duration_days) AS BIGINT) AS d, count(*) AS n
    FROM fact_rental r JOIN dim_film f ON f.film_key = r.film_key
    WHERE r.return_date_key IS NOT NULL
    GROUP BY f.film_id, f.title
) g
