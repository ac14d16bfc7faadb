WITH d AS (SELECT CAST(rental_date_actual AS DATE) AS day FROM fact_rental)
SELECT 'day' AS grain, day AS period_start, count(*) AS total_rentals FROM d GROUP BY day
UNION ALL
SELECT 'week', CAST(date_trunc('week', day) AS DATE), count(*) FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), count(*) FROM d GROUP BY 2
UNION ALL
SELECT 'year', CAST(date_trunc('year', day) AS DATE), count(*) FROM d GROUP BY 2
