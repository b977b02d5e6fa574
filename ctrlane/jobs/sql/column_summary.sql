-- Rows, nulls (NaN counted), distinct finite values, moments and deciles per float column.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
w AS (SELECT coalesce(l_feat_1::DOUBLE, 'NaN'::DOUBLE) AS l_feat_1, coalesce(l_feat_2::DOUBLE, 'NaN'::DOUBLE) AS l_feat_2, coalesce(l_feat_14::DOUBLE, 'NaN'::DOUBLE) AS l_feat_14, coalesce(feat_a_1::DOUBLE, 'NaN'::DOUBLE) AS feat_a_1, coalesce(feat_a_2::DOUBLE, 'NaN'::DOUBLE) AS feat_a_2, coalesce(feat_a_3::DOUBLE, 'NaN'::DOUBLE) AS feat_a_3, coalesce(feat_b_1::DOUBLE, 'NaN'::DOUBLE) AS feat_b_1, coalesce(feat_c_1::DOUBLE, 'NaN'::DOUBLE) AS feat_c_1, coalesce(feat_c_2::DOUBLE, 'NaN'::DOUBLE) AS feat_c_2, coalesce(feat_d_1::DOUBLE, 'NaN'::DOUBLE) AS feat_d_1, coalesce(feat_e_1::DOUBLE, 'NaN'::DOUBLE) AS feat_e_1, coalesce(feat_e_2::DOUBLE, 'NaN'::DOUBLE) AS feat_e_2, coalesce(feat_e_3::DOUBLE, 'NaN'::DOUBLE) AS feat_e_3, coalesce(feat_e_4::DOUBLE, 'NaN'::DOUBLE) AS feat_e_4, coalesce(history_a_1::DOUBLE, 'NaN'::DOUBLE) AS history_a_1, coalesce(history_a_2::DOUBLE, 'NaN'::DOUBLE) AS history_a_2, coalesce(history_a_3::DOUBLE, 'NaN'::DOUBLE) AS history_a_3, coalesce(history_b_1::DOUBLE, 'NaN'::DOUBLE) AS history_b_1, coalesce(history_b_2::DOUBLE, 'NaN'::DOUBLE) AS history_b_2 FROM t),
l AS (UNPIVOT w ON COLUMNS(*) INTO NAME "column" VALUE v),
n AS (SELECT count(*) AS rows FROM t)
SELECT "column", any_value(n.rows)::BIGINT AS rows,
       count(*) FILTER (WHERE v IS NULL OR (v::VARCHAR ILIKE '%nan%'))::BIGINT AS nulls,
       count(DISTINCT v) FILTER (WHERE isfinite(v))::BIGINT AS "distinct",
       (count(DISTINCT v) FILTER (WHERE isfinite(v)))::DOUBLE / any_value(n.rows) AS distinct_ratio,
       avg(v) FILTER (WHERE isfinite(v)) AS mean,
       stddev_samp(v) FILTER (WHERE isfinite(v)) AS std,
       min(v) FILTER (WHERE isfinite(v)) AS min,
       quantile_cont(v, 0.1) FILTER (WHERE isfinite(v)) AS p10,
       quantile_cont(v, 0.5) FILTER (WHERE isfinite(v)) AS p50,
       quantile_cont(v, 0.9) FILTER (WHERE isfinite(v)) AS p90,
       max(v) FILTER (WHERE isfinite(v)) AS max
FROM l, n GROUP BY "column"
