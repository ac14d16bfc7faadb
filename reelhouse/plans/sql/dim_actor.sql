SELECT row_number() OVER (ORDER BY actor_id) AS actor_key, actor_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name
FROM actor
