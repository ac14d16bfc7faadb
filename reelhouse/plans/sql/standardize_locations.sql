-- Title case: first letter of each space-separated word upper, the rest lower.
WITH cleaned AS (
    SELECT a.address_id, a.address, coalesce(a.address2, '') AS address2, a.district,
           array_to_string(list_transform(string_split(lower(trim(c.city, ' ')), ' '),
                           lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS city,
           array_to_string(list_transform(string_split(lower(trim(c.country, ' ')), ' '),
                           lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS country,
           a.postal_code, a.phone
    FROM address a JOIN city c ON c.city_id = a.city_id
)
SELECT min(address_id) AS address_id, address, address2, district, city, country, postal_code, phone,
       count(*) AS address_count
FROM cleaned
GROUP BY address, address2, district, city, country, postal_code, phone
