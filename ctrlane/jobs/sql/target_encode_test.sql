-- Test rows encoded with full-training totals (m = 50, levels under 20 rows pooled), unseen at the prior.
WITH t AS (SELECT ID, coalesce(any_value(gender), '__NA__') AS gender, coalesce(any_value(age_group), '__NA__') AS age_group,
                  coalesce(any_value(inventory_id), '__NA__') AS inventory_id, coalesce(any_value(day_of_week), '__NA__') AS day_of_week,
                  coalesce(any_value(hour), '__NA__') AS hour, coalesce(any_value(clicked), 0) AS y
           FROM train_impressions GROUP BY ID),
l AS (SELECT y, 'gender' AS col, gender AS lvl FROM t UNION ALL SELECT y, 'age_group', age_group FROM t
      UNION ALL SELECT y, 'inventory_id', inventory_id FROM t UNION ALL SELECT y, 'day_of_week', day_of_week FROM t
      UNION ALL SELECT y, 'hour', hour FROM t),
cnt AS (SELECT col, lvl, count(*) AS n FROM l GROUP BY col, lvl),
pl AS (SELECT l.y, l.col, l.lvl, CASE WHEN cnt.n < 20 THEN '__RARE__' ELSE l.lvl END AS plvl FROM l JOIN cnt ON l.col = cnt.col AND l.lvl = cnt.lvl),
tot AS (SELECT col, plvl, sum(y) AS s, count(*) AS n FROM pl GROUP BY col, plvl),
prior AS (SELECT avg(y) AS pr FROM t),
enc AS (SELECT m.col, m.lvl, (tot.s + 50 * prior.pr) / (tot.n + 50) AS te
        FROM (SELECT DISTINCT col, lvl, plvl FROM pl) m JOIN tot ON m.col = tot.col AND m.plvl = tot.plvl CROSS JOIN prior),
x AS (SELECT ID, coalesce(gender, '__NA__') AS gender, coalesce(age_group, '__NA__') AS age_group,
             coalesce(inventory_id, '__NA__') AS inventory_id, coalesce(day_of_week, '__NA__') AS day_of_week,
             coalesce(hour, '__NA__') AS hour FROM test_impressions)
SELECT x.ID,
  coalesce((SELECT te FROM enc WHERE col = 'gender' AND lvl = x.gender), (SELECT pr FROM prior)) AS gender_te,
  coalesce((SELECT te FROM enc WHERE col = 'age_group' AND lvl = x.age_group), (SELECT pr FROM prior)) AS age_group_te,
  coalesce((SELECT te FROM enc WHERE col = 'inventory_id' AND lvl = x.inventory_id), (SELECT pr FROM prior)) AS inventory_id_te,
  coalesce((SELECT te FROM enc WHERE col = 'day_of_week' AND lvl = x.day_of_week), (SELECT pr FROM prior)) AS day_of_week_te,
  coalesce((SELECT te FROM enc WHERE col = 'hour' AND lvl = x.hour), (SELECT pr FROM prior)) AS hour_te
FROM x
