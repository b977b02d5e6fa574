-- Per class, rows numbered in salted hash order; fold = number mod 5.
WITH t AS (SELECT ID, coalesce(any_value(clicked), 0)::TINYINT AS clicked FROM train_impressions GROUP BY ID)
SELECT ID, clicked,
       CAST((row_number() OVER (PARTITION BY clicked ORDER BY ('0x' || substr(md5('strat:' || ID), 1, 8))::UBIGINT, ID) - 1) % 5 AS INTEGER) AS fold
FROM t
