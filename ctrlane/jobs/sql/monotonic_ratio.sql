-- Shares of non-negative and non-positive neighbour differences of finite values in ID order.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
w AS (SELECT ID, l_feat_1::DOUBLE AS l_feat_1, l_feat_2::DOUBLE AS l_feat_2, l_feat_14::DOUBLE AS l_feat_14, feat_a_1::DOUBLE AS feat_a_1, feat_a_2::DOUBLE AS feat_a_2, feat_a_3::DOUBLE AS feat_a_3, feat_b_1::DOUBLE AS feat_b_1, feat_c_1::DOUBLE AS feat_c_1, feat_c_2::DOUBLE AS feat_c_2, feat_d_1::DOUBLE AS feat_d_1, feat_e_1::DOUBLE AS feat_e_1, feat_e_2::DOUBLE AS feat_e_2, feat_e_3::DOUBLE AS feat_e_3, feat_e_4::DOUBLE AS feat_e_4, history_a_1::DOUBLE AS history_a_1, history_a_2::DOUBLE AS history_a_2, history_a_3::DOUBLE AS history_a_3, history_b_1::DOUBLE AS history_b_1, history_b_2::DOUBLE AS history_b_2 FROM t),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (ID)) INTO NAME "column" VALUE v),
d AS (SELECT "column", v - lag(v) OVER (PARTITION BY "column" ORDER BY ID) AS d FROM l WHERE isfinite(v)),
c AS (SELECT "column", count(d) AS pairs, count(*) FILTER (WHERE d >= 0) AS inc, count(*) FILTER (WHERE d <= 0) AS dec FROM d GROUP BY "column")
SELECT "column", CASE WHEN pairs >= 2 THEN inc::DOUBLE / pairs ELSE 0.0 END AS inc_ratio,
       CASE WHEN pairs >= 2 THEN dec::DOUBLE / pairs ELSE 0.0 END AS dec_ratio FROM c
