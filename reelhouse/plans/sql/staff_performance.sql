SELECT s.staff_id, s.full_name, st.store_id, CAST(sum(p.payment_amount) AS DECIMAL(22, 2)) AS total_revenue,
       count(*) AS handled_payments
FROM fact_payment p
JOIN dim_staff s ON s.staff_key = p.staff_key
LEFT JOIN dim_store st ON st.store_key = s.store_key
GROUP BY s.staff_id, s.full_name, st.store_id
ORDER BY total_revenue DESC
