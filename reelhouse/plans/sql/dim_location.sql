-- One location per distinct seven-value place, keyed by its lowest address_id.
SELECT row_number() OVER (ORDER BY first_address_id) AS location_key,
       address, address2, district, city, country, postal_code, phone
FROM (
    SELECT address, address2, district, city, country, postal_code, phone, min(address_id) AS first_address_id
    FROM address_flat
    GROUP BY address, address2, district, city, country, postal_code, phone
) places
