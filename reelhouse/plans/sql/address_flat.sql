-- Addresses with a known city, city and country folded in, blanks as NULL.
SELECT a.address_id, a.address, nullif(a.address2, '') AS address2, nullif(a.district, '') AS district,
       c.city, c.country, nullif(a.postal_code, '') AS postal_code, nullif(a.phone, '') AS phone
FROM address a JOIN city c ON c.city_id = a.city_id
