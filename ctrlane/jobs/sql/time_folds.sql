-- Three expanding-window folds over positions in time order.
WITH t AS (SELECT ID, any_value(event_time) AS event_time FROM train_impressions GROUP BY ID),
p AS (SELECT ID, row_number() OVER (ORDER BY event_time ASC NULLS LAST, ID) - 1 AS p, count(*) OVER () AS n FROM t),
f AS (SELECT unnest([1, 2, 3]) AS fold)
SELECT fold::INTEGER AS fold, ID,
       CASE WHEN p >= n - (3 - fold + 1) * (n // 4) THEN 'valid' ELSE 'train' END AS role
FROM p, f WHERE p <= n - (3 - fold) * (n // 4) - 1
