-- Round-robin folds by position among distinct IDs in ascending order.
WITH t AS (SELECT DISTINCT ID FROM train_impressions)
SELECT ID, CAST(((row_number() OVER (ORDER BY ID) - 1) * 104729 + 42) % 5 AS INTEGER) AS fold FROM t
