SELECT df.film_key, dc.category_key
FROM film_category_pair p
JOIN dim_film df ON df.film_id = p.film_id
JOIN dim_category dc ON dc.category_id = p.category_id
