SELECT f.category_name, count(*) AS total_rentals
FROM fact_rental r JOIN dim_film f ON f.film_key = r.film_key
GROUP BY f.category_name
