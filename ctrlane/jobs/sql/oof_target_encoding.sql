-- Out-of-fold smoothed click rate (m = 50, levels under 20 rows pooled),
-- round-robin folds by ID position.
WITH base AS (
  SELECT ID, first(gender) AS gender, first(age_group) AS age_group,
         first(inventory_id) AS inventory_id, first(day_of_week) AS day_of_week,
         first(hour) AS hour, coalesce(first(clicked), 0) AS y
  FROM train_impressions GROUP BY ID),
f AS (SELECT *, CAST(((row_number() OVER (ORDER BY ID) - 1) * 104729 + 42) % 5 AS INTEGER) AS fold FROM base),
long AS (
  SELECT ID, fold, y, 'gender' AS col, coalesce(gender, '__NA__') AS lvl FROM f UNION ALL
  SELECT ID, fold, y, 'age_group', coalesce(age_group, '__NA__') FROM f UNION ALL
  SELECT ID, fold, y, 'inventory_id', coalesce(inventory_id, '__NA__') FROM f UNION ALL
  SELECT ID, fold, y, 'day_of_week', coalesce(day_of_week, '__NA__') FROM f UNION ALL
  SELECT ID, fold, y, 'hour', coalesce(hour, '__NA__') FROM f),
cnt AS (SELECT col, lvl, count(*) AS n FROM long GROUP BY col, lvl),
pl AS (SELECT l.*, CASE WHEN c.n < 20 THEN '__RARE__' ELSE l.lvl END AS plvl
       FROM long l JOIN cnt c ON l.col = c.col AND l.lvl = c.lvl),
tot AS (SELECT col, plvl, sum(y) AS s_all, count(*) AS n_all FROM pl GROUP BY col, plvl),
ft AS (SELECT col, plvl, fold, sum(y) AS s_f, count(*) AS n_f FROM pl GROUP BY col, plvl, fold),
prior AS (SELECT avg(y) AS pr FROM f),
enc AS (
  SELECT pl.ID, pl.fold, pl.col,
         CASE WHEN tot.n_all - ft.n_f > 0
              THEN (tot.s_all - ft.s_f + 50 * prior.pr) / (tot.n_all - ft.n_f + 50)
              ELSE prior.pr END AS te
  FROM pl JOIN tot ON pl.col = tot.col AND pl.plvl = tot.plvl
          JOIN ft ON pl.col = ft.col AND pl.plvl = ft.plvl AND pl.fold = ft.fold
          CROSS JOIN prior)
SELECT ID, fold,
       max(te) FILTER (WHERE col = 'gender') AS gender_te,
       max(te) FILTER (WHERE col = 'age_group') AS age_group_te,
       max(te) FILTER (WHERE col = 'inventory_id') AS inventory_id_te,
       max(te) FILTER (WHERE col = 'day_of_week') AS day_of_week_te,
       max(te) FILTER (WHERE col = 'hour') AS hour_te
FROM enc GROUP BY ID, fold
