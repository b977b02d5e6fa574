-- Log transform per float column from the sign and percentiles of its finite values.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
w AS (SELECT l_feat_1::DOUBLE AS l_feat_1, l_feat_2::DOUBLE AS l_feat_2, l_feat_14::DOUBLE AS l_feat_14, feat_a_1::DOUBLE AS feat_a_1, feat_a_2::DOUBLE AS feat_a_2, feat_a_3::DOUBLE AS feat_a_3, feat_b_1::DOUBLE AS feat_b_1, feat_c_1::DOUBLE AS feat_c_1, feat_c_2::DOUBLE AS feat_c_2, feat_d_1::DOUBLE AS feat_d_1, feat_e_1::DOUBLE AS feat_e_1, feat_e_2::DOUBLE AS feat_e_2, feat_e_3::DOUBLE AS feat_e_3, feat_e_4::DOUBLE AS feat_e_4, history_a_1::DOUBLE AS history_a_1, history_a_2::DOUBLE AS history_a_2, history_a_3::DOUBLE AS history_a_3, history_b_1::DOUBLE AS history_b_1, history_b_2::DOUBLE AS history_b_2 FROM t),
l AS (UNPIVOT w ON COLUMNS(*) INTO NAME "column" VALUE v),
s AS (SELECT "column", min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.99) AS p99
      FROM l WHERE isfinite(v) GROUP BY "column")
SELECT "column", CASE WHEN mn IS NULL OR mn >= 0 THEN 'log1p' WHEN mx <= 0 THEN 'slog1p'
                      WHEN abs(p01) <= 0.01 * abs(p99) OR abs(p01) <= 1e-6 THEN 'log1p_shift' ELSE 'slog1p' END AS action
FROM s
