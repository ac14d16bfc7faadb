WITH activity AS (SELECT customer_key, rental_date_actual AS t FROM fact_rental
                  UNION ALL SELECT customer_key, payment_date_actual FROM fact_payment),
     a AS (SELECT customer_key, min(t) AS first_activity, max(t) AS last_activity FROM activity GROUP BY customer_key)
SELECT c.customer_id,
       CAST(coalesce((SELECT sum(payment_amount) FROM fact_payment p WHERE p.customer_key = c.customer_key), 0) AS DECIMAL(22, 2)) AS total_revenue,
       (SELECT count(*) FROM fact_rental r WHERE r.customer_key = c.customer_key) AS total_rentals,
       a.first_activity, a.last_activity,
       CAST((epoch_us(a.last_activity) - epoch_us(a.first_activity)) // 86400000000 AS INTEGER) AS tenure_days
FROM dim_customer c LEFT JOIN a ON a.customer_key = c.customer_key
