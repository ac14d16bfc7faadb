WITH paid AS (SELECT p.*, f.rental_rate FROM fact_payment p JOIN dim_film f ON f.film_key = p.film_key WHERE p.payment_amount > 0),
     typical AS (SELECT rental_rate, quantile_disc(payment_amount, 0.5) AS typical_amount FROM paid GROUP BY rental_rate)
SELECT p.payment_id, p.payment_date_actual, c.customer_id, s.staff_id, p.payment_amount, t.typical_amount
FROM paid p JOIN typical t ON t.rental_rate = p.rental_rate
JOIN dim_customer c ON c.customer_key = p.customer_key
JOIN dim_staff s ON s.staff_key = p.staff_key
WHERE p.payment_amount >= 100 * t.typical_amount
