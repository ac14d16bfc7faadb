-- Row counts of the twelve tables the full load publishes.
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_language', count(*) FROM dim_language
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_actor', count(*) FROM dim_actor
UNION ALL SELECT 'dim_film', count(*) FROM dim_film
UNION ALL SELECT 'bridge_film_actor', count(*) FROM bridge_film_actor
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_staff', count(*) FROM dim_staff
UNION ALL SELECT 'fact_rental', count(*) FROM fact_rental
UNION ALL SELECT 'fact_payment', count(*) FROM fact_payment
