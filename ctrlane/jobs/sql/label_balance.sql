-- Clicks, non-clicks, prior and positive class weight over distinct IDs.
WITH t AS (SELECT ID, coalesce(any_value(clicked), 0) AS y FROM train_impressions GROUP BY ID)
SELECT count(*) FILTER (WHERE y = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE y <> 1)::BIGINT AS negatives,
       (count(*) FILTER (WHERE y = 1))::DOUBLE / greatest(1, count(*)) AS prior,
       greatest(1.0, (count(*) FILTER (WHERE y <> 1))::DOUBLE / greatest(1, count(*) FILTER (WHERE y = 1))) AS class_weight
FROM t
