-- Training count of each row's level for six columns (null and NaN one level), train and test rows.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
lv AS (SELECT 'train' AS source, ID, coalesce(gender, '__NA__') AS gender, coalesce(age_group, '__NA__') AS age_group,
              coalesce(inventory_id, '__NA__') AS inventory_id, coalesce(day_of_week, '__NA__') AS day_of_week,
              coalesce(hour, '__NA__') AS hour,
              CASE WHEN l_feat_14 IS NULL OR (l_feat_14::VARCHAR ILIKE '%nan%') THEN '__NA__' ELSE l_feat_14::DOUBLE::VARCHAR END AS l_feat_14 FROM t
       UNION ALL
       SELECT 'test', ID, coalesce(gender, '__NA__'), coalesce(age_group, '__NA__'), coalesce(inventory_id, '__NA__'),
              coalesce(day_of_week, '__NA__'), coalesce(hour, '__NA__'),
              CASE WHEN l_feat_14 IS NULL OR (l_feat_14::VARCHAR ILIKE '%nan%') THEN '__NA__' ELSE l_feat_14::DOUBLE::VARCHAR END FROM test_impressions),
tr AS (SELECT * FROM lv WHERE source = 'train')
SELECT source, ID,
  coalesce((SELECT count(*) FROM tr WHERE tr.gender = lv.gender), 0)::BIGINT AS gender_freq,
  coalesce((SELECT count(*) FROM tr WHERE tr.age_group = lv.age_group), 0)::BIGINT AS age_group_freq,
  coalesce((SELECT count(*) FROM tr WHERE tr.inventory_id = lv.inventory_id), 0)::BIGINT AS inventory_id_freq,
  coalesce((SELECT count(*) FROM tr WHERE tr.day_of_week = lv.day_of_week), 0)::BIGINT AS day_of_week_freq,
  coalesce((SELECT count(*) FROM tr WHERE tr.hour = lv.hour), 0)::BIGINT AS hour_freq,
  coalesce((SELECT count(*) FROM tr WHERE tr.l_feat_14 = lv.l_feat_14), 0)::BIGINT AS l_feat_14_freq
FROM lv
