-- Impressions and clicks per UTC day and slot, with all subtotals.
WITH t AS (SELECT CAST(first(event_time) AT TIME ZONE 'UTC' AS DATE) AS day, first(inventory_id) AS inventory_id,
                  coalesce(first(clicked), 0) AS y FROM train_impressions GROUP BY ID)
SELECT CASE grouping(day, inventory_id) WHEN 0 THEN 'day_slot' WHEN 1 THEN 'day' WHEN 2 THEN 'slot' ELSE 'all' END AS "grouping",
       day, inventory_id, count(*) AS impressions, sum(y)::BIGINT AS clicks, avg(y) AS click_rate
FROM t GROUP BY CUBE (day, inventory_id)
