SELECT row_number() OVER (ORDER BY f.film_id) AS film_key, f.film_id, f.title, f.description, f.release_year,
       CASE WHEN l.language_key IS NULL THEN error('unknown film language') ELSE l.language_key END AS language_key,
       ol.language_key AS original_language_key, f.rental_duration, f.rental_rate, f.length AS length_minutes,
       f.replacement_cost, f.rating, f.special_features,
       coalesce(dc.category_key, u.category_key) AS category_key,
       coalesce(pc.category_name, u.category_name) AS category_name
FROM film f
LEFT JOIN dim_language l ON l.language_id = f.language_id
LEFT JOIN dim_language ol ON ol.language_id = f.original_language_id
LEFT JOIN primary_category pc ON pc.film_id = f.film_id
LEFT JOIN dim_category dc ON dc.category_id = pc.category_id
CROSS JOIN (SELECT category_key, category_name FROM dim_category WHERE category_id IS NULL) u
