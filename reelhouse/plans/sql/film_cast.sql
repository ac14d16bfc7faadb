SELECT f.film_id, f.title, a.actor_id, a.full_name AS actor_name
FROM bridge_film_actor b
JOIN dim_film f ON f.film_key = b.film_key
JOIN dim_actor a ON a.actor_key = b.actor_key
