WITH r AS (SELECT staff_key, count(*) AS n FROM fact_rental GROUP BY staff_key),
     p AS (SELECT staff_key, sum(payment_amount) AS revenue, count(*) AS n FROM fact_payment GROUP BY staff_key)
SELECT s.staff_id, s.full_name, coalesce(r.n, 0) AS rentals_handled, coalesce(p.n, 0) AS payments_handled,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(22, 2)) AS revenue_handled
FROM dim_staff s
LEFT JOIN r ON r.staff_key = s.staff_key
LEFT JOIN p ON p.staff_key = s.staff_key
