SELECT CAST(payment_date_key // 10000 AS INTEGER) AS year,
       CAST((payment_date_key // 100) % 100 AS INTEGER) AS month_number,
       monthname(make_date(CAST(payment_date_key // 10000 AS INTEGER), CAST((payment_date_key // 100) % 100 AS INTEGER), 1)) AS month_name,
       CAST(payment_date_key // 10000 AS VARCHAR) || '-' || lpad(CAST((payment_date_key // 100) % 100 AS VARCHAR), 2, '0') AS month_label,
       CAST(sum(payment_amount) AS DECIMAL(22, 2)) AS total_revenue, count(*) AS payment_count
FROM fact_payment
GROUP BY 1, 2, 3, 4
ORDER BY year, month_number
