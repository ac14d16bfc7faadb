SELECT CASE WHEN df.film_key IS NULL THEN error('unmapped film') ELSE df.film_key END AS film_key,
       CASE WHEN da.actor_key IS NULL THEN error('unmapped actor') ELSE da.actor_key END AS actor_key
FROM (SELECT DISTINCT film_id, actor_id FROM film_actor) p
LEFT JOIN dim_film df ON df.film_id = p.film_id
LEFT JOIN dim_actor da ON da.actor_id = p.actor_id
