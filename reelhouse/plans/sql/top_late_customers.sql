SELECT c.customer_id, c.full_name, count(*) AS late_returns
FROM fact_rental r JOIN dim_customer c ON c.customer_key = r.customer_key
WHERE r.is_late_return
GROUP BY c.customer_id, c.full_name
ORDER BY late_returns DESC, c.customer_id
LIMIT 10
