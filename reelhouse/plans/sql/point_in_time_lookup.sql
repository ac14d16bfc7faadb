SELECT r.rental_id, c.customer_id, v.customer_key
FROM fact_rental r
JOIN dim_customer c ON c.customer_key = r.customer_key
LEFT JOIN customer_scd2 v
  ON v.customer_id = c.customer_id AND v.eff_start_date <= CAST(r.rental_date_actual AS DATE)
 AND (v.eff_end_date IS NULL OR CAST(r.rental_date_actual AS DATE) < v.eff_end_date)
