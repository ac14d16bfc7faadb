-- The known category whose name sorts first, ties to the lower id.
SELECT film_id, category_id, category_name FROM film_category_pair
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY category_name, category_id) = 1
