-- Plan rows in order with trimmed column, trimmed lower-case action; incomplete rows removed.
WITH p AS (SELECT row_number() OVER () AS r, * FROM cleaning_plan),
k AS (SELECT r, trim("column") AS "column", lower(trim(action)) AS action, value, value2, threshold, params FROM p
      WHERE "column" IS NOT NULL AND trim("column") <> '' AND action IS NOT NULL AND trim(action) <> '')
SELECT CAST(row_number() OVER (ORDER BY r) AS INTEGER) AS step, "column", action, value, value2, threshold, params FROM k
