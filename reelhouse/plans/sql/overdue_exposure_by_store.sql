WITH late AS (
    SELECT store_key, film_key,
           (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(rental_date_actual)) // 86400000000 - expected_duration_days AS days
    FROM fact_rental
    WHERE rental_date_actual <= TIMESTAMP '2025-01-01'
      AND (return_date_actual IS NULL OR return_date_actual > TIMESTAMP '2025-01-01'))
SELECT s.store_id, count(l.days) AS overdue_rentals, CAST(coalesce(sum(l.days), 0) AS BIGINT) AS days_overdue,
       CAST(coalesce(sum(l.days * f.rental_rate), 0) AS DECIMAL(22, 2)) AS fees_at_risk
FROM dim_store s
LEFT JOIN late l ON l.store_key = s.store_key AND l.days > 0
LEFT JOIN dim_film f ON f.film_key = l.film_key
GROUP BY s.store_id
