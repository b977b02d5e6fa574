-- Missing and non-finite values to 0, others clipped to plus or minus one million.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1)
SELECT ID, CASE WHEN l_feat_1 IS NULL OR NOT isfinite(l_feat_1::DOUBLE) THEN 0.0 ELSE least(greatest(l_feat_1::DOUBLE, -1000000.0), 1000000.0) END AS l_feat_1, CASE WHEN l_feat_2 IS NULL OR NOT isfinite(l_feat_2::DOUBLE) THEN 0.0 ELSE least(greatest(l_feat_2::DOUBLE, -1000000.0), 1000000.0) END AS l_feat_2, CASE WHEN l_feat_14 IS NULL OR NOT isfinite(l_feat_14::DOUBLE) THEN 0.0 ELSE least(greatest(l_feat_14::DOUBLE, -1000000.0), 1000000.0) END AS l_feat_14, CASE WHEN feat_a_1 IS NULL OR NOT isfinite(feat_a_1::DOUBLE) THEN 0.0 ELSE least(greatest(feat_a_1::DOUBLE, -1000000.0), 1000000.0) END AS feat_a_1, CASE WHEN feat_a_2 IS NULL OR NOT isfinite(feat_a_2::DOUBLE) THEN 0.0 ELSE least(greatest(feat_a_2::DOUBLE, -1000000.0), 1000000.0) END AS feat_a_2, CASE WHEN feat_a_3 IS NULL OR NOT isfinite(feat_a_3::DOUBLE) THEN 0.0 ELSE least(greatest(feat_a_3::DOUBLE, -1000000.0), 1000000.0) END AS feat_a_3, CASE WHEN feat_b_1 IS NULL OR NOT isfinite(feat_b_1::DOUBLE) THEN 0.0 ELSE least(greatest(feat_b_1::DOUBLE, -1000000.0), 1000000.0) END AS feat_b_1, CASE WHEN feat_c_1 IS NULL OR NOT isfinite(feat_c_1::DOUBLE) THEN 0.0 ELSE least(greatest(feat_c_1::DOUBLE, -1000000.0), 1000000.0) END AS feat_c_1, CASE WHEN feat_c_2 IS NULL OR NOT isfinite(feat_c_2::DOUBLE) THEN 0.0 ELSE least(greatest(feat_c_2::DOUBLE, -1000000.0), 1000000.0) END AS feat_c_2, CASE WHEN feat_d_1 IS NULL OR NOT isfinite(feat_d_1::DOUBLE) THEN 0.0 ELSE least(greatest(feat_d_1::DOUBLE, -1000000.0), 1000000.0) END AS feat_d_1, CASE WHEN feat_e_1 IS NULL OR NOT isfinite(feat_e_1::DOUBLE) THEN 0.0 ELSE least(greatest(feat_e_1::DOUBLE, -1000000.0), 1000000.0) END AS feat_e_1, CASE WHEN feat_e_2 IS NULL OR NOT isfinite(feat_e_2::DOUBLE) THEN 0.0 ELSE least(greatest(feat_e_2::DOUBLE, -1000000.0), 1000000.0) END AS feat_e_2, CASE WHEN feat_e_3 IS NULL OR NOT isfinite(feat_e_3::DOUBLE) THEN 0.0 ELSE least(greatest(feat_e_3::DOUBLE, -1000000.0), 1000000.0) END AS feat_e_3, CASE WHEN feat_e_4 IS NULL OR NOT isfinite(feat_e_4::DOUBLE) THEN 0.0 ELSE least(greatest(feat_e_4::DOUBLE, -1000000.0), 1000000.0) END AS feat_e_4, CASE WHEN history_a_1 IS NULL OR NOT isfinite(history_a_1::DOUBLE) THEN 0.0 ELSE least(greatest(history_a_1::DOUBLE, -1000000.0), 1000000.0) END AS history_a_1, CASE WHEN history_a_2 IS NULL OR NOT isfinite(history_a_2::DOUBLE) THEN 0.0 ELSE least(greatest(history_a_2::DOUBLE, -1000000.0), 1000000.0) END AS history_a_2, CASE WHEN history_a_3 IS NULL OR NOT isfinite(history_a_3::DOUBLE) THEN 0.0 ELSE least(greatest(history_a_3::DOUBLE, -1000000.0), 1000000.0) END AS history_a_3, CASE WHEN history_b_1 IS NULL OR NOT isfinite(history_b_1::DOUBLE) THEN 0.0 ELSE least(greatest(history_b_1::DOUBLE, -1000000.0), 1000000.0) END AS history_b_1, CASE WHEN history_b_2 IS NULL OR NOT isfinite(history_b_2::DOUBLE) THEN 0.0 ELSE least(greatest(history_b_2::DOUBLE, -1000000.0), 1000000.0) END AS history_b_2 FROM t
