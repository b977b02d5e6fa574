-- Exact statistics of finite values per float column (interpolated percentiles).
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
l AS (UNPIVOT (SELECT l_feat_1::DOUBLE l_feat_1, l_feat_2::DOUBLE l_feat_2, l_feat_14::DOUBLE l_feat_14,
                 feat_a_1::DOUBLE feat_a_1, feat_a_2::DOUBLE feat_a_2, feat_a_3::DOUBLE feat_a_3,
                 feat_b_1::DOUBLE feat_b_1, feat_c_1::DOUBLE feat_c_1, feat_c_2::DOUBLE feat_c_2,
                 feat_d_1::DOUBLE feat_d_1, feat_e_1::DOUBLE feat_e_1, feat_e_2::DOUBLE feat_e_2,
                 feat_e_3::DOUBLE feat_e_3, feat_e_4::DOUBLE feat_e_4, history_a_1::DOUBLE history_a_1,
                 history_a_2::DOUBLE history_a_2, history_a_3::DOUBLE history_a_3,
                 history_b_1::DOUBLE history_b_1, history_b_2::DOUBLE history_b_2 FROM t)
      ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT "column", min(v) AS min, max(v) AS max, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99
FROM l WHERE isfinite(v) GROUP BY "column"
