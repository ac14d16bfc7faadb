-- One row per declared constraint of the warehouse schema, with its violation count.
SELECT 'dim_date' AS table_name, 'primary_key' AS kind, 'date_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(date_key IS NULL) AS has_null FROM dim_date GROUP BY date_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date', 'not_null', 'date_key', NULL, (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'full_date', NULL, (SELECT count(*) FROM dim_date WHERE full_date IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'day_of_week', NULL, (SELECT count(*) FROM dim_date WHERE day_of_week IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'day_name', NULL, (SELECT count(*) FROM dim_date WHERE day_name IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'day_of_month', NULL, (SELECT count(*) FROM dim_date WHERE day_of_month IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'day_of_year', NULL, (SELECT count(*) FROM dim_date WHERE day_of_year IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'week_of_year', NULL, (SELECT count(*) FROM dim_date WHERE week_of_year IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'month_number', NULL, (SELECT count(*) FROM dim_date WHERE month_number IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'month_name', NULL, (SELECT count(*) FROM dim_date WHERE month_name IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'quarter', NULL, (SELECT count(*) FROM dim_date WHERE quarter IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'year', NULL, (SELECT count(*) FROM dim_date WHERE year IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'is_weekend', NULL, (SELECT count(*) FROM dim_date WHERE is_weekend IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'is_weekday', NULL, (SELECT count(*) FROM dim_date WHERE is_weekday IS NULL)
UNION ALL
SELECT 'dim_date', 'not_null', 'fiscal_year', NULL, (SELECT count(*) FROM dim_date WHERE fiscal_year IS NULL)
UNION ALL
SELECT 'dim_date', 'max_length', 'day_name', '10', (SELECT count(*) FROM dim_date WHERE length(day_name) > 10)
UNION ALL
SELECT 'dim_date', 'max_length', 'month_name', '10', (SELECT count(*) FROM dim_date WHERE length(month_name) > 10)
UNION ALL
SELECT 'dim_location' AS table_name, 'primary_key' AS kind, 'location_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(location_key IS NULL) AS has_null FROM dim_location GROUP BY location_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_location', 'not_null', 'location_key', NULL, (SELECT count(*) FROM dim_location WHERE location_key IS NULL)
UNION ALL
SELECT 'dim_location', 'not_null', 'address', NULL, (SELECT count(*) FROM dim_location WHERE address IS NULL)
UNION ALL
SELECT 'dim_location', 'not_null', 'city', NULL, (SELECT count(*) FROM dim_location WHERE city IS NULL)
UNION ALL
SELECT 'dim_location', 'not_null', 'country', NULL, (SELECT count(*) FROM dim_location WHERE country IS NULL)
UNION ALL
SELECT 'dim_location', 'max_length', 'address', '50', (SELECT count(*) FROM dim_location WHERE length(address) > 50)
UNION ALL
SELECT 'dim_location', 'max_length', 'address2', '50', (SELECT count(*) FROM dim_location WHERE length(address2) > 50)
UNION ALL
SELECT 'dim_location', 'max_length', 'district', '20', (SELECT count(*) FROM dim_location WHERE length(district) > 20)
UNION ALL
SELECT 'dim_location', 'max_length', 'city', '50', (SELECT count(*) FROM dim_location WHERE length(city) > 50)
UNION ALL
SELECT 'dim_location', 'max_length', 'country', '50', (SELECT count(*) FROM dim_location WHERE length(country) > 50)
UNION ALL
SELECT 'dim_location', 'max_length', 'postal_code', '10', (SELECT count(*) FROM dim_location WHERE length(postal_code) > 10)
UNION ALL
SELECT 'dim_location', 'max_length', 'phone', '20', (SELECT count(*) FROM dim_location WHERE length(phone) > 20)
UNION ALL
SELECT 'dim_customer' AS table_name, 'primary_key' AS kind, 'customer_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(customer_key IS NULL) AS has_null FROM dim_customer GROUP BY customer_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customer', 'not_null', 'customer_key', NULL, (SELECT count(*) FROM dim_customer WHERE customer_key IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'customer_id', NULL, (SELECT count(*) FROM dim_customer WHERE customer_id IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'first_name', NULL, (SELECT count(*) FROM dim_customer WHERE first_name IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'last_name', NULL, (SELECT count(*) FROM dim_customer WHERE last_name IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'full_name', NULL, (SELECT count(*) FROM dim_customer WHERE full_name IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'location_key', NULL, (SELECT count(*) FROM dim_customer WHERE location_key IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'active', NULL, (SELECT count(*) FROM dim_customer WHERE active IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'eff_start_date', NULL, (SELECT count(*) FROM dim_customer WHERE eff_start_date IS NULL)
UNION ALL
SELECT 'dim_customer', 'not_null', 'is_current', NULL, (SELECT count(*) FROM dim_customer WHERE is_current IS NULL)
UNION ALL
SELECT 'dim_customer', 'max_length', 'first_name', '45', (SELECT count(*) FROM dim_customer WHERE length(first_name) > 45)
UNION ALL
SELECT 'dim_customer', 'max_length', 'last_name', '45', (SELECT count(*) FROM dim_customer WHERE length(last_name) > 45)
UNION ALL
SELECT 'dim_customer', 'max_length', 'full_name', '91', (SELECT count(*) FROM dim_customer WHERE length(full_name) > 91)
UNION ALL
SELECT 'dim_customer', 'max_length', 'email', '50', (SELECT count(*) FROM dim_customer WHERE length(email) > 50)
UNION ALL
SELECT 'dim_customer', 'foreign_key', 'location_key', 'dim_location', (SELECT count(*) FROM dim_customer x WHERE x.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_location y WHERE y.location_key = x.location_key))
UNION ALL
SELECT 'dim_language' AS table_name, 'primary_key' AS kind, 'language_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(language_key IS NULL) AS has_null FROM dim_language GROUP BY language_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_language', 'not_null', 'language_key', NULL, (SELECT count(*) FROM dim_language WHERE language_key IS NULL)
UNION ALL
SELECT 'dim_language', 'not_null', 'language_id', NULL, (SELECT count(*) FROM dim_language WHERE language_id IS NULL)
UNION ALL
SELECT 'dim_language', 'not_null', 'language_name', NULL, (SELECT count(*) FROM dim_language WHERE language_name IS NULL)
UNION ALL
SELECT 'dim_language', 'max_length', 'language_name', '20', (SELECT count(*) FROM dim_language WHERE length(language_name) > 20)
UNION ALL
SELECT 'dim_category' AS table_name, 'primary_key' AS kind, 'category_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(category_key IS NULL) AS has_null FROM dim_category GROUP BY category_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_category', 'not_null', 'category_key', NULL, (SELECT count(*) FROM dim_category WHERE category_key IS NULL)
UNION ALL
SELECT 'dim_category', 'not_null', 'category_id', NULL,
       (SELECT count(*) - max(CASE WHEN category_name = 'Uncategorized' THEN 1 ELSE 0 END) FROM dim_category WHERE category_id IS NULL)
UNION ALL
SELECT 'dim_category', 'not_null', 'category_name', NULL, (SELECT count(*) FROM dim_category WHERE category_name IS NULL)
UNION ALL
SELECT 'dim_category', 'max_length', 'category_name', '25', (SELECT count(*) FROM dim_category WHERE length(category_name) > 25)
UNION ALL
SELECT 'dim_actor' AS table_name, 'primary_key' AS kind, 'actor_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(actor_key IS NULL) AS has_null FROM dim_actor GROUP BY actor_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_actor', 'not_null', 'actor_key', NULL, (SELECT count(*) FROM dim_actor WHERE actor_key IS NULL)
UNION ALL
SELECT 'dim_actor', 'not_null', 'actor_id', NULL, (SELECT count(*) FROM dim_actor WHERE actor_id IS NULL)
UNION ALL
SELECT 'dim_actor', 'not_null', 'first_name', NULL, (SELECT count(*) FROM dim_actor WHERE first_name IS NULL)
UNION ALL
SELECT 'dim_actor', 'not_null', 'last_name', NULL, (SELECT count(*) FROM dim_actor WHERE last_name IS NULL)
UNION ALL
SELECT 'dim_actor', 'not_null', 'full_name', NULL, (SELECT count(*) FROM dim_actor WHERE full_name IS NULL)
UNION ALL
SELECT 'dim_actor', 'max_length', 'first_name', '45', (SELECT count(*) FROM dim_actor WHERE length(first_name) > 45)
UNION ALL
SELECT 'dim_actor', 'max_length', 'last_name', '45', (SELECT count(*) FROM dim_actor WHERE length(last_name) > 45)
UNION ALL
SELECT 'dim_actor', 'max_length', 'full_name', '91', (SELECT count(*) FROM dim_actor WHERE length(full_name) > 91)
UNION ALL
SELECT 'dim_film' AS table_name, 'primary_key' AS kind, 'film_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(film_key IS NULL) AS has_null FROM dim_film GROUP BY film_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_film', 'not_null', 'film_key', NULL, (SELECT count(*) FROM dim_film WHERE film_key IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'film_id', NULL, (SELECT count(*) FROM dim_film WHERE film_id IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'title', NULL, (SELECT count(*) FROM dim_film WHERE title IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'language_key', NULL, (SELECT count(*) FROM dim_film WHERE language_key IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'rental_duration', NULL, (SELECT count(*) FROM dim_film WHERE rental_duration IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'rental_rate', NULL, (SELECT count(*) FROM dim_film WHERE rental_rate IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'replacement_cost', NULL, (SELECT count(*) FROM dim_film WHERE replacement_cost IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'category_key', NULL, (SELECT count(*) FROM dim_film WHERE category_key IS NULL)
UNION ALL
SELECT 'dim_film', 'not_null', 'category_name', NULL, (SELECT count(*) FROM dim_film WHERE category_name IS NULL)
UNION ALL
SELECT 'dim_film', 'max_length', 'title', '128', (SELECT count(*) FROM dim_film WHERE length(title) > 128)
UNION ALL
SELECT 'dim_film', 'max_length', 'rating', '10', (SELECT count(*) FROM dim_film WHERE length(rating) > 10)
UNION ALL
SELECT 'dim_film', 'max_length', 'special_features', '255', (SELECT count(*) FROM dim_film WHERE length(special_features) > 255)
UNION ALL
SELECT 'dim_film', 'max_length', 'category_name', '25', (SELECT count(*) FROM dim_film WHERE length(category_name) > 25)
UNION ALL
SELECT 'dim_film', 'foreign_key', 'language_key', 'dim_language', (SELECT count(*) FROM dim_film x WHERE x.language_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_language y WHERE y.language_key = x.language_key))
UNION ALL
SELECT 'dim_film', 'foreign_key', 'category_key', 'dim_category', (SELECT count(*) FROM dim_film x WHERE x.category_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_category y WHERE y.category_key = x.category_key))
UNION ALL
SELECT 'bridge_film_actor' AS table_name, 'primary_key' AS kind, 'film_key,actor_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(film_key IS NULL OR actor_key IS NULL) AS has_null FROM bridge_film_actor GROUP BY film_key, actor_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'bridge_film_actor', 'not_null', 'film_key', NULL, (SELECT count(*) FROM bridge_film_actor WHERE film_key IS NULL)
UNION ALL
SELECT 'bridge_film_actor', 'not_null', 'actor_key', NULL, (SELECT count(*) FROM bridge_film_actor WHERE actor_key IS NULL)
UNION ALL
SELECT 'bridge_film_actor', 'foreign_key', 'film_key', 'dim_film', (SELECT count(*) FROM bridge_film_actor x WHERE x.film_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_film y WHERE y.film_key = x.film_key))
UNION ALL
SELECT 'bridge_film_actor', 'foreign_key', 'actor_key', 'dim_actor', (SELECT count(*) FROM bridge_film_actor x WHERE x.actor_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_actor y WHERE y.actor_key = x.actor_key))
UNION ALL
SELECT 'dim_store' AS table_name, 'primary_key' AS kind, 'store_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(store_key IS NULL) AS has_null FROM dim_store GROUP BY store_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_store', 'not_null', 'store_key', NULL, (SELECT count(*) FROM dim_store WHERE store_key IS NULL)
UNION ALL
SELECT 'dim_store', 'not_null', 'store_id', NULL, (SELECT count(*) FROM dim_store WHERE store_id IS NULL)
UNION ALL
SELECT 'dim_store', 'not_null', 'location_key', NULL, (SELECT count(*) FROM dim_store WHERE location_key IS NULL)
UNION ALL
SELECT 'dim_store', 'max_length', 'manager_name', '91', (SELECT count(*) FROM dim_store WHERE length(manager_name) > 91)
UNION ALL
SELECT 'dim_store', 'foreign_key', 'location_key', 'dim_location', (SELECT count(*) FROM dim_store x WHERE x.location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_location y WHERE y.location_key = x.location_key))
UNION ALL
SELECT 'dim_staff' AS table_name, 'primary_key' AS kind, 'staff_key' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(staff_key IS NULL) AS has_null FROM dim_staff GROUP BY staff_key) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_staff', 'not_null', 'staff_key', NULL, (SELECT count(*) FROM dim_staff WHERE staff_key IS NULL)
UNION ALL
SELECT 'dim_staff', 'not_null', 'staff_id', NULL, (SELECT count(*) FROM dim_staff WHERE staff_id IS NULL)
UNION ALL
SELECT 'dim_staff', 'not_null', 'first_name', NULL, (SELECT count(*) FROM dim_staff WHERE first_name IS NULL)
UNION ALL
SELECT 'dim_staff', 'not_null', 'last_name', NULL, (SELECT count(*) FROM dim_staff WHERE last_name IS NULL)
UNION ALL
SELECT 'dim_staff', 'not_null', 'full_name', NULL, (SELECT count(*) FROM dim_staff WHERE full_name IS NULL)
UNION ALL
SELECT 'dim_staff', 'not_null', 'store_key', NULL, (SELECT count(*) FROM dim_staff WHERE store_key IS NULL)
UNION ALL
SELECT 'dim_staff', 'not_null', 'active', NULL, (SELECT count(*) FROM dim_staff WHERE active IS NULL)
UNION ALL
SELECT 'dim_staff', 'max_length', 'first_name', '45', (SELECT count(*) FROM dim_staff WHERE length(first_name) > 45)
UNION ALL
SELECT 'dim_staff', 'max_length', 'last_name', '45', (SELECT count(*) FROM dim_staff WHERE length(last_name) > 45)
UNION ALL
SELECT 'dim_staff', 'max_length', 'full_name', '91', (SELECT count(*) FROM dim_staff WHERE length(full_name) > 91)
UNION ALL
SELECT 'dim_staff', 'max_length', 'email', '50', (SELECT count(*) FROM dim_staff WHERE length(email) > 50)
UNION ALL
SELECT 'dim_staff', 'foreign_key', 'store_key', 'dim_store', (SELECT count(*) FROM dim_staff x WHERE x.store_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store y WHERE y.store_key = x.store_key))
UNION ALL
SELECT 'fact_rental' AS table_name, 'primary_key' AS kind, 'rental_id' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(rental_id IS NULL) AS has_null FROM fact_rental GROUP BY rental_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_rental', 'not_null', 'rental_id', NULL, (SELECT count(*) FROM fact_rental WHERE rental_id IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'rental_date_key', NULL, (SELECT count(*) FROM fact_rental WHERE rental_date_key IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'customer_key', NULL, (SELECT count(*) FROM fact_rental WHERE customer_key IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'film_key', NULL, (SELECT count(*) FROM fact_rental WHERE film_key IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'store_key', NULL, (SELECT count(*) FROM fact_rental WHERE store_key IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'staff_key', NULL, (SELECT count(*) FROM fact_rental WHERE staff_key IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'inventory_id', NULL, (SELECT count(*) FROM fact_rental WHERE inventory_id IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'expected_duration_days', NULL, (SELECT count(*) FROM fact_rental WHERE expected_duration_days IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'rental_count', NULL, (SELECT count(*) FROM fact_rental WHERE rental_count IS NULL)
UNION ALL
SELECT 'fact_rental', 'not_null', 'rental_date_actual', NULL, (SELECT count(*) FROM fact_rental WHERE rental_date_actual IS NULL)
UNION ALL
SELECT 'fact_rental', 'foreign_key', 'rental_date_key', 'dim_date', (SELECT count(*) FROM fact_rental x WHERE x.rental_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_key = x.rental_date_key))
UNION ALL
SELECT 'fact_rental', 'foreign_key', 'return_date_key', 'dim_date', (SELECT count(*) FROM fact_rental x WHERE x.return_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_key = x.return_date_key))
UNION ALL
SELECT 'fact_rental', 'foreign_key', 'customer_key', 'dim_customer', (SELECT count(*) FROM fact_rental x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer y WHERE y.customer_key = x.customer_key))
UNION ALL
SELECT 'fact_rental', 'foreign_key', 'film_key', 'dim_film', (SELECT count(*) FROM fact_rental x WHERE x.film_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_film y WHERE y.film_key = x.film_key))
UNION ALL
SELECT 'fact_rental', 'foreign_key', 'store_key', 'dim_store', (SELECT count(*) FROM fact_rental x WHERE x.store_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store y WHERE y.store_key = x.store_key))
UNION ALL
SELECT 'fact_rental', 'foreign_key', 'staff_key', 'dim_staff', (SELECT count(*) FROM fact_rental x WHERE x.staff_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_staff y WHERE y.staff_key = x.staff_key))
UNION ALL
SELECT 'fact_payment' AS table_name, 'primary_key' AS kind, 'payment_id' AS column_name, CAST(NULL AS VARCHAR) AS detail,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n, bool_or(payment_id IS NULL) AS has_null FROM fact_payment GROUP BY payment_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payment', 'not_null', 'payment_id', NULL, (SELECT count(*) FROM fact_payment WHERE payment_id IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'payment_date_key', NULL, (SELECT count(*) FROM fact_payment WHERE payment_date_key IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'customer_key', NULL, (SELECT count(*) FROM fact_payment WHERE customer_key IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'staff_key', NULL, (SELECT count(*) FROM fact_payment WHERE staff_key IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'store_key', NULL, (SELECT count(*) FROM fact_payment WHERE store_key IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'film_key', NULL, (SELECT count(*) FROM fact_payment WHERE film_key IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'payment_amount', NULL, (SELECT count(*) FROM fact_payment WHERE payment_amount IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'payment_count', NULL, (SELECT count(*) FROM fact_payment WHERE payment_count IS NULL)
UNION ALL
SELECT 'fact_payment', 'not_null', 'payment_date_actual', NULL, (SELECT count(*) FROM fact_payment WHERE payment_date_actual IS NULL)
UNION ALL
SELECT 'fact_payment', 'foreign_key', 'payment_date_key', 'dim_date', (SELECT count(*) FROM fact_payment x WHERE x.payment_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_key = x.payment_date_key))
UNION ALL
SELECT 'fact_payment', 'foreign_key', 'customer_key', 'dim_customer', (SELECT count(*) FROM fact_payment x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer y WHERE y.customer_key = x.customer_key))
UNION ALL
SELECT 'fact_payment', 'foreign_key', 'staff_key', 'dim_staff', (SELECT count(*) FROM fact_payment x WHERE x.staff_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_staff y WHERE y.staff_key = x.staff_key))
UNION ALL
SELECT 'fact_payment', 'foreign_key', 'store_key', 'dim_store', (SELECT count(*) FROM fact_payment x WHERE x.store_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store y WHERE y.store_key = x.store_key))
UNION ALL
SELECT 'fact_payment', 'foreign_key', 'film_key', 'dim_film', (SELECT count(*) FROM fact_payment x WHERE x.film_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_film y WHERE y.film_key = x.film_key))
