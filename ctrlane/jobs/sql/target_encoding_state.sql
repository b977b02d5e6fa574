-- Label sums and rows per pooled level (levels under 20 rows as __RARE__), plus a prior row.
WITH t AS (SELECT ID, coalesce(any_value(gender), '__NA__') AS gender, coalesce(any_value(age_group), '__NA__') AS age_group,
                  coalesce(any_value(inventory_id), '__NA__') AS inventory_id, coalesce(any_value(day_of_week), '__NA__') AS day_of_week,
                  coalesce(any_value(hour), '__NA__') AS hour, coalesce(any_value(clicked), 0) AS y
           FROM train_impressions GROUP BY ID),
l AS (UNPIVOT t ON gender, age_group, inventory_id, day_of_week, hour INTO NAME col VALUE lvl),
cnt AS (SELECT col, lvl, count(*) AS n FROM l GROUP BY col, lvl),
pl AS (SELECT l.y, l.col, CASE WHEN cnt.n < 20 THEN '__RARE__' ELSE l.lvl END AS plvl FROM l JOIN cnt ON l.col = cnt.col AND l.lvl = cnt.lvl)
SELECT col AS "column", plvl AS level, sum(y)::BIGINT AS label_sum, count(*)::BIGINT AS rows FROM pl GROUP BY col, plvl
UNION ALL
SELECT '__prior__', '', sum(y)::BIGINT, count(*)::BIGINT FROM t
