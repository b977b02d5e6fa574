-- Five-fold (MD5 folds) smoothed click rate of six columns, m = 20, no pooling; test at full totals.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
lv AS (SELECT ID, CAST(('0x' || substr(md5(ID), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold, coalesce(clicked, 0) AS y,
              coalesce(gender, '__NA__') AS gender, coalesce(age_group, '__NA__') AS age_group,
              coalesce(inventory_id, '__NA__') AS inventory_id, coalesce(day_of_week, '__NA__') AS day_of_week,
              coalesce(hour, '__NA__') AS hour,
              CASE WHEN l_feat_14 IS NULL OR l_feat_14::VARCHAR ILIKE '%nan%' THEN '__NA__' ELSE l_feat_14::DOUBLE::VARCHAR END AS l_feat_14
       FROM t),
l AS (UNPIVOT lv ON gender, age_group, inventory_id, day_of_week, hour, l_feat_14 INTO NAME col VALUE lvl),
tot AS (SELECT col, lvl, sum(y) AS s, count(*) AS n FROM l GROUP BY col, lvl),
ft AS (SELECT col, lvl, fold, sum(y) AS s, count(*) AS n FROM l GROUP BY col, lvl, fold),
prior AS (SELECT avg(y) AS pr FROM lv),
tr AS (SELECT l.ID, l.fold, l.col,
              CASE WHEN tot.n - ft.n > 0 THEN (tot.s - ft.s + 20 * prior.pr) / (tot.n - ft.n + 20) ELSE prior.pr END AS te
       FROM l JOIN tot ON l.col = tot.col AND l.lvl = tot.lvl JOIN ft ON l.col = ft.col AND l.lvl = ft.lvl AND l.fold = ft.fold, prior),
x AS (SELECT ID, coalesce(gender, '__NA__') AS gender, coalesce(age_group, '__NA__') AS age_group,
             coalesce(inventory_id, '__NA__') AS inventory_id, coalesce(day_of_week, '__NA__') AS day_of_week,
             coalesce(hour, '__NA__') AS hour,
             CASE WHEN l_feat_14 IS NULL OR l_feat_14::VARCHAR ILIKE '%nan%' THEN '__NA__' ELSE l_feat_14::DOUBLE::VARCHAR END AS l_feat_14
      FROM test_impressions),
xl AS (UNPIVOT x ON gender, age_group, inventory_id, day_of_week, hour, l_feat_14 INTO NAME col VALUE lvl),
te AS (SELECT xl.ID, xl.col, coalesce((tot.s + 20 * prior.pr) / (tot.n + 20), prior.pr) AS te
       FROM xl LEFT JOIN tot ON xl.col = tot.col AND xl.lvl = tot.lvl, prior)
SELECT 'train' AS source, ID, fold,
  max(te) FILTER (WHERE col = 'gender') AS gender_te, max(te) FILTER (WHERE col = 'age_group') AS age_group_te,
  max(te) FILTER (WHERE col = 'inventory_id') AS inventory_id_te, max(te) FILTER (WHERE col = 'day_of_week') AS day_of_week_te,
  max(te) FILTER (WHERE col = 'hour') AS hour_te, max(te) FILTER (WHERE col = 'l_feat_14') AS l_feat_14_te
FROM tr GROUP BY ID, fold
UNION ALL
SELECT 'test', ID, NULL::INTEGER,
  max(te) FILTER (WHERE col = 'gender'), max(te) FILTER (WHERE col = 'age_group'),
  max(te) FILTER (WHERE col = 'inventory_id'), max(te) FILTER (WHERE col = 'day_of_week'),
  max(te) FILTER (WHERE col = 'hour'), max(te) FILTER (WHERE col = 'l_feat_14')
FROM te GROUP BY ID
