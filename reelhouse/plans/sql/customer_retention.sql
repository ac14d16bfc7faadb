WITH m AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', rental_date_actual) AS DATE) AS month FROM fact_rental),
     c AS (SELECT customer_key, min(month) AS cohort_month FROM m GROUP BY customer_key),
     n AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       n.customers AS cohort_customers, count(*) AS active_customers,
       CAST(((20000 * count(*) + n.customers) // (2 * n.customers)) / 100.0 AS DECIMAL(10, 2)) AS retention_percentage
FROM m JOIN c ON c.customer_key = m.customer_key JOIN n ON n.cohort_month = c.cohort_month
GROUP BY c.cohort_month, m.month, n.customers
