-- Null as __NA__, training levels under 50 rows as __RARE__, train and test rows.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
both_rows AS (SELECT 'train' AS source, ID, gender, age_group, inventory_id, day_of_week, hour FROM t
              UNION ALL SELECT 'test', ID, gender, age_group, inventory_id, day_of_week, hour FROM test_impressions),
l AS (UNPIVOT (SELECT gender, age_group, inventory_id, day_of_week, hour FROM t) ON COLUMNS(*) INTO NAME col VALUE lvl),
rare AS (SELECT col, lvl FROM l GROUP BY col, lvl HAVING count(*) < 50)
SELECT source, ID,
  CASE WHEN gender IS NULL THEN '__NA__' WHEN gender IN (SELECT lvl FROM rare WHERE col = 'gender') THEN '__RARE__' ELSE gender END AS gender,
  CASE WHEN age_group IS NULL THEN '__NA__' WHEN age_group IN (SELECT lvl FROM rare WHERE col = 'age_group') THEN '__RARE__' ELSE age_group END AS age_group,
  CASE WHEN inventory_id IS NULL THEN '__NA__' WHEN inventory_id IN (SELECT lvl FROM rare WHERE col = 'inventory_id') THEN '__RARE__' ELSE inventory_id END AS inventory_id,
  CASE WHEN day_of_week IS NULL THEN '__NA__' WHEN day_of_week IN (SELECT lvl FROM rare WHERE col = 'day_of_week') THEN '__RARE__' ELSE day_of_week END AS day_of_week,
  CASE WHEN hour IS NULL THEN '__NA__' WHEN hour IN (SELECT lvl FROM rare WHERE col = 'hour') THEN '__RARE__' ELSE hour END AS hour
FROM both_rows
