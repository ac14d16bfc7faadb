SELECT l.language_id, l.language_name, count(*) AS total_rentals
FROM fact_rental r
JOIN dim_film f ON f.film_key = r.film_key
JOIN dim_language l ON l.language_key = f.language_key
GROUP BY l.language_id, l.language_name
