-- Type-2 versions: a state opens a version when email, address or status changes.
WITH states AS (SELECT DISTINCT * FROM renter),
ordered AS (
    SELECT *, row_number() OVER w AS pos,
           lag(email) OVER w AS p_email, lag(address_id) OVER w AS p_address, lag(active) OVER w AS p_active
    FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY last_update NULLS FIRST, store_id NULLS FIRST,
                 first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, address_id NULLS FIRST,
                 active NULLS FIRST, create_date NULLS FIRST)
),
opened AS (
    SELECT *, CASE WHEN pos = 1 THEN CAST(create_date AS DATE) ELSE CAST(last_update AS DATE) END AS eff_start_date
    FROM ordered
    WHERE pos = 1 OR email IS DISTINCT FROM p_email OR address_id IS DISTINCT FROM p_address
       OR active IS DISTINCT FROM p_active
),
kept AS (
    SELECT * FROM opened
    QUALIFY lead(eff_start_date) OVER (PARTITION BY customer_id ORDER BY pos) IS NULL
         OR lead(eff_start_date) OVER (PARTITION BY customer_id ORDER BY pos) <> eff_start_date
)
SELECT *, lead(eff_start_date) OVER (PARTITION BY customer_id ORDER BY pos) AS eff_end_date,
       lead(eff_start_date) OVER (PARTITION BY customer_id ORDER BY pos) IS NULL AS is_current
FROM kept
