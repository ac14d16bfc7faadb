WITH paid AS (SELECT p.payment_amount AS amount, CAST(p.payment_date_actual AS DATE) AS day, c.customer_id, c.location_key
              FROM fact_payment p JOIN dim_customer c ON c.customer_key = p.customer_key),
     placed AS (
         SELECT coalesce((SELECT max(v.location_key) FROM customer_scd2 v WHERE v.customer_id = p.customer_id
                            AND v.eff_start_date <= p.day AND (v.eff_end_date IS NULL OR p.day < v.eff_end_date)),
                         (SELECT arg_min(v.location_key, v.eff_start_date) FROM customer_scd2 v WHERE v.customer_id = p.customer_id)) AS location_key,
                amount AS amount_then, 1 AS n_then, 0 AS amount_now, 0 AS n_now FROM paid p
         UNION ALL SELECT location_key, 0, 0, amount, 1 FROM paid)
SELECT l.country, l.city, CAST(sum(amount_then) AS DECIMAL(22, 2)) AS revenue_then, CAST(sum(n_then) AS BIGINT) AS payments_then,
       CAST(sum(amount_now) AS DECIMAL(22, 2)) AS revenue_now, CAST(sum(n_now) AS BIGINT) AS payments_now
FROM placed p JOIN dim_location l ON l.location_key = p.location_key
GROUP BY l.country, l.city
