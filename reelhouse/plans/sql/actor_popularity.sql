WITH fr AS (SELECT film_key, count(*) AS n FROM fact_rental GROUP BY film_key),
     per_actor AS (
        SELECT b.actor_key, count(DISTINCT b.film_key) AS film_count, coalesce(sum(fr.n), 0) AS total_rentals
        FROM bridge_film_actor b LEFT JOIN fr ON fr.film_key = b.film_key
        GROUP BY b.actor_key
     )
SELECT a.actor_id, a.full_name, coalesce(pa.film_count, 0) AS film_count,
       CAST(coalesce(pa.total_rentals, 0) AS BIGINT) AS total_rentals
FROM dim_actor a LEFT JOIN per_actor pa ON pa.actor_key = a.actor_key
