-- The staged warehouse's constraint audit; published only when every count is zero.
SELECT c.*, (SELECT max(violations) FROM constraint_check) = 0 AS published
FROM constraint_check c
