-- address_id -> location_key for every kept address.
SELECT f.address_id, l.location_key
FROM address_flat f JOIN dim_location l
  ON f.address IS NOT DISTINCT FROM l.address AND f.address2 IS NOT DISTINCT FROM l.address2
 AND f.district IS NOT DISTINCT FROM l.district AND f.city IS NOT DISTINCT FROM l.city
 AND f.country IS NOT DISTINCT FROM l.country AND f.postal_code IS NOT DISTINCT FROM l.postal_code
 AND f.phone IS NOT DISTINCT FROM l.phone
