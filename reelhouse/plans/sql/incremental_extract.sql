SELECT * FROM rental WHERE last_update > TIMESTAMP '2024-07-01 00:00:00'
