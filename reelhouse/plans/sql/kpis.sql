SELECT CAST(coalesce((SELECT sum(payment_amount) FROM fact_payment), 0) AS DECIMAL(22, 2)) AS total_revenue,
       (SELECT count(*) FROM fact_rental) AS total_rentals,
       (SELECT count(*) FROM dim_customer WHERE is_current) AS total_customers,
       (SELECT count(*) FROM dim_film) AS total_films,
       (SELECT count(*) FROM dim_store) AS total_stores,
       (SELECT count(*) FROM dim_staff) AS total_staff
