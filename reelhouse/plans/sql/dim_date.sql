-- Calendar: whole years over every rental, return and payment date.
WITH bounds AS (
    SELECT make_date(year(min(d)), 1, 1) AS s, make_date(year(max(d)), 12, 31) AS e
    FROM (
        SELECT CAST(rental_date AS DATE) AS d FROM rental
        UNION ALL SELECT CAST(return_date AS DATE) FROM rental
        UNION ALL SELECT CAST(payment_date AS DATE) FROM payment
    ) dates
), days AS (
    SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS full_date FROM bounds WHERE s <= e
)
SELECT
    CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
    full_date,
    CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
    dayname(full_date) AS day_name,
    CAST(day(full_date) AS INTEGER) AS day_of_month,
    CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
    CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
    CAST(month(full_date) AS INTEGER) AS month_number,
    monthname(full_date) AS month_name,
    CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(year(full_date) AS INTEGER) AS year,
    dayofweek(full_date) IN (0, 6) AS is_weekend,
    dayofweek(full_date) NOT IN (0, 6) AS is_weekday,
    CAST(year(full_date) AS INTEGER) AS fiscal_year
FROM days
