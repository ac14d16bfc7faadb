WITH p AS (
    SELECT CAST(payment_date_key // 10000 AS INTEGER) AS year,
           CAST((payment_date_key // 100) % 100 AS INTEGER) AS month_number, payment_amount
    FROM fact_payment
)
SELECT year, CAST((month_number - 1) // 3 + 1 AS INTEGER) AS quarter, month_number,
       CAST(CASE grouping(year, CAST((month_number - 1) // 3 + 1 AS INTEGER), month_number)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(22, 2)) AS total_revenue, count(*) AS payment_count
FROM p
GROUP BY ROLLUP (year, CAST((month_number - 1) // 3 + 1 AS INTEGER), month_number)
