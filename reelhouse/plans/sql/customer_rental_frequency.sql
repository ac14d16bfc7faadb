SELECT c.customer_id, count(*) AS total_rentals, min(r.rental_date_actual) AS first_rental_date,
       max(r.rental_date_actual) AS last_rental_date,
       CASE WHEN count(*) > 1 THEN
           ((epoch_us(max(r.rental_date_actual)) - epoch_us(min(r.rental_date_actual))) / 86400000000.0) / (count(*) - 1)
       END AS avg_days_between_rentals
FROM fact_rental r JOIN dim_customer c ON c.customer_key = r.customer_key
GROUP BY c.customer_id
