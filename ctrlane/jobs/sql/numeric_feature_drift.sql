-- Missing shares and greatest distance of the cumulative shares per numeric column.
WITH a AS (SELECT COLUMNS('feat|history')::DOUBLE FROM (SELECT DISTINCT ON (ID) * FROM train_impressions)),
b AS (SELECT COLUMNS('feat|history')::DOUBLE FROM test_impressions),
l AS (SELECT 1 AS a, 0 AS b, * FROM a UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
      UNION ALL SELECT 0, 1, * FROM b UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
g AS (SELECT "column", v, coalesce(v::VARCHAR <> 'nan', false) AS present, sum(a) AS a, sum(b) AS b FROM l GROUP BY ALL),
c AS (SELECT *, sum(a) OVER w / nullif(sum(a) OVER (PARTITION BY "column", present), 0) AS fa,
             sum(b) OVER w / nullif(sum(b) OVER (PARTITION BY "column", present), 0) AS fb
      FROM g WINDOW w AS (PARTITION BY "column", present ORDER BY v))
SELECT "column", coalesce(sum(a) FILTER (NOT present), 0) / sum(a) AS train_missing, coalesce(sum(b) FILTER (NOT present), 0) / sum(b) AS test_missing,
       max(abs(fa - fb)) FILTER (present) AS ks
FROM c GROUP BY "column"
