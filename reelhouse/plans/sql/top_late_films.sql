SELECT f.film_id, f.title, count(*) AS late_returns
FROM fact_rental r JOIN dim_film f ON f.film_key = r.film_key
WHERE r.is_late_return
GROUP BY f.film_id, f.title
ORDER BY late_returns DESC, f.film_id
LIMIT 10
