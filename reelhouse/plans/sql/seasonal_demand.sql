WITH m AS (SELECT month(rental_date_actual) AS month, count(*) AS n FROM fact_rental GROUP BY 1),
     periods AS (
        SELECT 'month' AS grain, monthname(make_date(2000, month, 1)) AS period, n AS total_rentals FROM m
        UNION ALL
        SELECT 'season', CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                              WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END, sum(n)
        FROM m GROUP BY 2
     )
SELECT grain, period, CAST(total_rentals AS BIGINT) AS total_rentals,
       CAST(rank() OVER (PARTITION BY grain ORDER BY total_rentals DESC) AS INTEGER) AS demand_rank
FROM periods
