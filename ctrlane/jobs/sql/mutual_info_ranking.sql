-- Mutual information between each float column's quantile bin (as in quantile_bins) and the label,
-- ranked descending with ties by name; the top 40 are selected.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
e AS (SELECT (SELECT list_sort(list_distinct(quantile_cont(l_feat_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(l_feat_1::DOUBLE)) AS e_l_feat_1, (SELECT list_sort(list_distinct(quantile_cont(l_feat_2::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(l_feat_2::DOUBLE)) AS e_l_feat_2, (SELECT list_sort(list_distinct(quantile_cont(l_feat_14::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(l_feat_14::DOUBLE)) AS e_l_feat_14, (SELECT list_sort(list_distinct(quantile_cont(feat_a_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_a_1::DOUBLE)) AS e_feat_a_1, (SELECT list_sort(list_distinct(quantile_cont(feat_a_2::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_a_2::DOUBLE)) AS e_feat_a_2, (SELECT list_sort(list_distinct(quantile_cont(feat_a_3::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_a_3::DOUBLE)) AS e_feat_a_3, (SELECT list_sort(list_distinct(quantile_cont(feat_b_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_b_1::DOUBLE)) AS e_feat_b_1, (SELECT list_sort(list_distinct(quantile_cont(feat_c_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_c_1::DOUBLE)) AS e_feat_c_1, (SELECT list_sort(list_distinct(quantile_cont(feat_c_2::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_c_2::DOUBLE)) AS e_feat_c_2, (SELECT list_sort(list_distinct(quantile_cont(feat_d_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_d_1::DOUBLE)) AS e_feat_d_1, (SELECT list_sort(list_distinct(quantile_cont(feat_e_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_e_1::DOUBLE)) AS e_feat_e_1, (SELECT list_sort(list_distinct(quantile_cont(feat_e_2::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_e_2::DOUBLE)) AS e_feat_e_2, (SELECT list_sort(list_distinct(quantile_cont(feat_e_3::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_e_3::DOUBLE)) AS e_feat_e_3, (SELECT list_sort(list_distinct(quantile_cont(feat_e_4::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(feat_e_4::DOUBLE)) AS e_feat_e_4, (SELECT list_sort(list_distinct(quantile_cont(history_a_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(history_a_1::DOUBLE)) AS e_history_a_1, (SELECT list_sort(list_distinct(quantile_cont(history_a_2::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(history_a_2::DOUBLE)) AS e_history_a_2, (SELECT list_sort(list_distinct(quantile_cont(history_a_3::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(history_a_3::DOUBLE)) AS e_history_a_3, (SELECT list_sort(list_distinct(quantile_cont(history_b_1::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(history_b_1::DOUBLE)) AS e_history_b_1, (SELECT list_sort(list_distinct(quantile_cont(history_b_2::DOUBLE, [0.0, 0.03125, 0.0625, 0.09375, 0.125, 0.15625, 0.1875, 0.21875, 0.25, 0.28125, 0.3125, 0.34375, 0.375, 0.40625, 0.4375, 0.46875, 0.5, 0.53125, 0.5625, 0.59375, 0.625, 0.65625, 0.6875, 0.71875, 0.75, 0.78125, 0.8125, 0.84375, 0.875, 0.90625, 0.9375, 0.96875, 1.0]))) FROM t WHERE isfinite(history_b_2::DOUBLE)) AS e_history_b_2),
b AS (SELECT coalesce(clicked, 0) AS y, CASE WHEN l_feat_1 IS NULL OR (l_feat_1::VARCHAR ILIKE '%nan%') OR len(e_l_feat_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_l_feat_1, lambda e: e <= l_feat_1::DOUBLE)) - 1, 0), len(e_l_feat_1) - 2) + 1 END::INTEGER AS l_feat_1_bin, CASE WHEN l_feat_2 IS NULL OR (l_feat_2::VARCHAR ILIKE '%nan%') OR len(e_l_feat_2) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_l_feat_2, lambda e: e <= l_feat_2::DOUBLE)) - 1, 0), len(e_l_feat_2) - 2) + 1 END::INTEGER AS l_feat_2_bin, CASE WHEN l_feat_14 IS NULL OR (l_feat_14::VARCHAR ILIKE '%nan%') OR len(e_l_feat_14) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_l_feat_14, lambda e: e <= l_feat_14::DOUBLE)) - 1, 0), len(e_l_feat_14) - 2) + 1 END::INTEGER AS l_feat_14_bin, CASE WHEN feat_a_1 IS NULL OR (feat_a_1::VARCHAR ILIKE '%nan%') OR len(e_feat_a_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_a_1, lambda e: e <= feat_a_1::DOUBLE)) - 1, 0), len(e_feat_a_1) - 2) + 1 END::INTEGER AS feat_a_1_bin, CASE WHEN feat_a_2 IS NULL OR (feat_a_2::VARCHAR ILIKE '%nan%') OR len(e_feat_a_2) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_a_2, lambda e: e <= feat_a_2::DOUBLE)) - 1, 0), len(e_feat_a_2) - 2) + 1 END::INTEGER AS feat_a_2_bin, CASE WHEN feat_a_3 IS NULL OR (feat_a_3::VARCHAR ILIKE '%nan%') OR len(e_feat_a_3) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_a_3, lambda e: e <= feat_a_3::DOUBLE)) - 1, 0), len(e_feat_a_3) - 2) + 1 END::INTEGER AS feat_a_3_bin, CASE WHEN feat_b_1 IS NULL OR (feat_b_1::VARCHAR ILIKE '%nan%') OR len(e_feat_b_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_b_1, lambda e: e <= feat_b_1::DOUBLE)) - 1, 0), len(e_feat_b_1) - 2) + 1 END::INTEGER AS feat_b_1_bin, CASE WHEN feat_c_1 IS NULL OR (feat_c_1::VARCHAR ILIKE '%nan%') OR len(e_feat_c_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_c_1, lambda e: e <= feat_c_1::DOUBLE)) - 1, 0), len(e_feat_c_1) - 2) + 1 END::INTEGER AS feat_c_1_bin, CASE WHEN feat_c_2 IS NULL OR (feat_c_2::VARCHAR ILIKE '%nan%') OR len(e_feat_c_2) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_c_2, lambda e: e <= feat_c_2::DOUBLE)) - 1, 0), len(e_feat_c_2) - 2) + 1 END::INTEGER AS feat_c_2_bin, CASE WHEN feat_d_1 IS NULL OR (feat_d_1::VARCHAR ILIKE '%nan%') OR len(e_feat_d_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_d_1, lambda e: e <= feat_d_1::DOUBLE)) - 1, 0), len(e_feat_d_1) - 2) + 1 END::INTEGER AS feat_d_1_bin, CASE WHEN feat_e_1 IS NULL OR (feat_e_1::VARCHAR ILIKE '%nan%') OR len(e_feat_e_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_e_1, lambda e: e <= feat_e_1::DOUBLE)) - 1, 0), len(e_feat_e_1) - 2) + 1 END::INTEGER AS feat_e_1_bin, CASE WHEN feat_e_2 IS NULL OR (feat_e_2::VARCHAR ILIKE '%nan%') OR len(e_feat_e_2) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_e_2, lambda e: e <= feat_e_2::DOUBLE)) - 1, 0), len(e_feat_e_2) - 2) + 1 END::INTEGER AS feat_e_2_bin, CASE WHEN feat_e_3 IS NULL OR (feat_e_3::VARCHAR ILIKE '%nan%') OR len(e_feat_e_3) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_e_3, lambda e: e <= feat_e_3::DOUBLE)) - 1, 0), len(e_feat_e_3) - 2) + 1 END::INTEGER AS feat_e_3_bin, CASE WHEN feat_e_4 IS NULL OR (feat_e_4::VARCHAR ILIKE '%nan%') OR len(e_feat_e_4) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_feat_e_4, lambda e: e <= feat_e_4::DOUBLE)) - 1, 0), len(e_feat_e_4) - 2) + 1 END::INTEGER AS feat_e_4_bin, CASE WHEN history_a_1 IS NULL OR (history_a_1::VARCHAR ILIKE '%nan%') OR len(e_history_a_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_history_a_1, lambda e: e <= history_a_1::DOUBLE)) - 1, 0), len(e_history_a_1) - 2) + 1 END::INTEGER AS history_a_1_bin, CASE WHEN history_a_2 IS NULL OR (history_a_2::VARCHAR ILIKE '%nan%') OR len(e_history_a_2) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_history_a_2, lambda e: e <= history_a_2::DOUBLE)) - 1, 0), len(e_history_a_2) - 2) + 1 END::INTEGER AS history_a_2_bin, CASE WHEN history_a_3 IS NULL OR (history_a_3::VARCHAR ILIKE '%nan%') OR len(e_history_a_3) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_history_a_3, lambda e: e <= history_a_3::DOUBLE)) - 1, 0), len(e_history_a_3) - 2) + 1 END::INTEGER AS history_a_3_bin, CASE WHEN history_b_1 IS NULL OR (history_b_1::VARCHAR ILIKE '%nan%') OR len(e_history_b_1) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_history_b_1, lambda e: e <= history_b_1::DOUBLE)) - 1, 0), len(e_history_b_1) - 2) + 1 END::INTEGER AS history_b_1_bin, CASE WHEN history_b_2 IS NULL OR (history_b_2::VARCHAR ILIKE '%nan%') OR len(e_history_b_2) < 3 THEN 0 ELSE least(greatest(len(list_filter(e_history_b_2, lambda e: e <= history_b_2::DOUBLE)) - 1, 0), len(e_history_b_2) - 2) + 1 END::INTEGER AS history_b_2_bin FROM t, e),
l AS (UNPIVOT b ON COLUMNS(* EXCLUDE (y)) INTO NAME bc VALUE bin),
j AS (SELECT bc, bin, y, count(*)::DOUBLE AS nby FROM l GROUP BY ALL),
m AS (SELECT j.*, sum(nby) OVER (PARTITION BY bc, bin) AS nb, sum(nby) OVER (PARTITION BY bc, y) AS ny,
             sum(nby) OVER (PARTITION BY bc) AS n FROM j),
mi AS (SELECT replace(bc, '_bin', '') AS "column", sum(nby / n * ln(nby * n / (nb * ny))) AS mutual_info FROM m GROUP BY bc)
SELECT "column", mutual_info, CAST(row_number() OVER (ORDER BY mutual_info DESC, "column") AS INTEGER) AS rank,
       row_number() OVER (ORDER BY mutual_info DESC, "column") <= 40 AS selected
FROM mi
