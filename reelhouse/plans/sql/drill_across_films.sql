WITH r AS (SELECT film_key, count(*) AS n FROM fact_rental GROUP BY film_key),
     p AS (SELECT film_key, sum(payment_amount) AS revenue, count(*) AS n FROM fact_payment GROUP BY film_key)
SELECT d.film_id, coalesce(r.n, 0) AS total_rentals, coalesce(p.n, 0) AS total_payments,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(22, 2)) AS total_revenue
FROM dim_film d
LEFT JOIN r ON r.film_key = d.film_key
LEFT JOIN p ON p.film_key = d.film_key
