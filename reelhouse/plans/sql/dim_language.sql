SELECT row_number() OVER (ORDER BY language_id) AS language_key, language_id, trim(name, ' ') AS language_name
FROM film_language
