SELECT *, left_rows * (right_rows - 1) AS extra_rows
FROM join_keys
WHERE key_value IS NOT NULL AND left_rows >= 1 AND right_rows >= 2
