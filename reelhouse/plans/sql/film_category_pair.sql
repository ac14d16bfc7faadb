-- Distinct known (film, category) pairs.
SELECT DISTINCT f.film_id, c.category_id, c.name AS category_name
FROM (SELECT film_id, unnest(category_ids) AS category_id FROM film) f
JOIN category c ON c.category_id = f.category_id
