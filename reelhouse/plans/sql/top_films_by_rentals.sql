SELECT f.title, f.category_name, count(*) AS total_rentals
FROM fact_rental r JOIN dim_film f ON f.film_key = r.film_key
GROUP BY f.title, f.category_name
ORDER BY total_rentals DESC, f.title, f.category_name
LIMIT 10
