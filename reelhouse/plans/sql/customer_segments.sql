WITH c AS (
    SELECT d.customer_id, r.last_rental, r.total_rentals,
           CAST(coalesce((SELECT sum(payment_amount) FROM fact_payment p
                          WHERE p.customer_key = d.customer_key AND p.payment_date_actual < TIMESTAMP '2025-01-01'), 0) AS DECIMAL(22, 2)) AS total_revenue
    FROM dim_customer d JOIN (SELECT customer_key, max(rental_date_actual) AS last_rental, count(*) AS total_rentals FROM fact_rental
                              WHERE rental_date_actual < TIMESTAMP '2025-01-01' GROUP BY customer_key) r ON r.customer_key = d.customer_key),
scored AS (
    SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_rental) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_rentals) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
    FROM c)
SELECT *, concat(recency_score, frequency_score, revenue_score) AS segment FROM scored
