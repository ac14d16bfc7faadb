SELECT row_number() OVER (ORDER BY category_id) AS category_key, category_id, name AS category_name FROM category
UNION ALL
SELECT (SELECT count(*) FROM category) + 1, CAST(NULL AS BIGINT), 'Uncategorized'
