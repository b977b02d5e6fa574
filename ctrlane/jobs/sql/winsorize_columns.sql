-- Each float column clipped to its own interpolated 1st and 99th percentiles.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
b AS (SELECT (SELECT quantile_cont(l_feat_1::DOUBLE, 0.01) FROM t WHERE isfinite(l_feat_1::DOUBLE)) AS lo_l_feat_1, (SELECT quantile_cont(l_feat_1::DOUBLE, 0.99) FROM t WHERE isfinite(l_feat_1::DOUBLE)) AS hi_l_feat_1, (SELECT quantile_cont(l_feat_2::DOUBLE, 0.01) FROM t WHERE isfinite(l_feat_2::DOUBLE)) AS lo_l_feat_2, (SELECT quantile_cont(l_feat_2::DOUBLE, 0.99) FROM t WHERE isfinite(l_feat_2::DOUBLE)) AS hi_l_feat_2, (SELECT quantile_cont(l_feat_14::DOUBLE, 0.01) FROM t WHERE isfinite(l_feat_14::DOUBLE)) AS lo_l_feat_14, (SELECT quantile_cont(l_feat_14::DOUBLE, 0.99) FROM t WHERE isfinite(l_feat_14::DOUBLE)) AS hi_l_feat_14, (SELECT quantile_cont(feat_a_1::DOUBLE, 0.01) FROM t WHERE isfinite(feat_a_1::DOUBLE)) AS lo_feat_a_1, (SELECT quantile_cont(feat_a_1::DOUBLE, 0.99) FROM t WHERE isfinite(feat_a_1::DOUBLE)) AS hi_feat_a_1, (SELECT quantile_cont(feat_a_2::DOUBLE, 0.01) FROM t WHERE isfinite(feat_a_2::DOUBLE)) AS lo_feat_a_2, (SELECT quantile_cont(feat_a_2::DOUBLE, 0.99) FROM t WHERE isfinite(feat_a_2::DOUBLE)) AS hi_feat_a_2, (SELECT quantile_cont(feat_a_3::DOUBLE, 0.01) FROM t WHERE isfinite(feat_a_3::DOUBLE)) AS lo_feat_a_3, (SELECT quantile_cont(feat_a_3::DOUBLE, 0.99) FROM t WHERE isfinite(feat_a_3::DOUBLE)) AS hi_feat_a_3, (SELECT quantile_cont(feat_b_1::DOUBLE, 0.01) FROM t WHERE isfinite(feat_b_1::DOUBLE)) AS lo_feat_b_1, (SELECT quantile_cont(feat_b_1::DOUBLE, 0.99) FROM t WHERE isfinite(feat_b_1::DOUBLE)) AS hi_feat_b_1, (SELECT quantile_cont(feat_c_1::DOUBLE, 0.01) FROM t WHERE isfinite(feat_c_1::DOUBLE)) AS lo_feat_c_1, (SELECT quantile_cont(feat_c_1::DOUBLE, 0.99) FROM t WHERE isfinite(feat_c_1::DOUBLE)) AS hi_feat_c_1, (SELECT quantile_cont(feat_c_2::DOUBLE, 0.01) FROM t WHERE isfinite(feat_c_2::DOUBLE)) AS lo_feat_c_2, (SELECT quantile_cont(feat_c_2::DOUBLE, 0.99) FROM t WHERE isfinite(feat_c_2::DOUBLE)) AS hi_feat_c_2, (SELECT quantile_cont(feat_d_1::DOUBLE, 0.01) FROM t WHERE isfinite(feat_d_1::DOUBLE)) AS lo_feat_d_1, (SELECT quantile_cont(feat_d_1::DOUBLE, 0.99) FROM t WHERE isfinite(feat_d_1::DOUBLE)) AS hi_feat_d_1, (SELECT quantile_cont(feat_e_1::DOUBLE, 0.01) FROM t WHERE isfinite(feat_e_1::DOUBLE)) AS lo_feat_e_1, (SELECT quantile_cont(feat_e_1::DOUBLE, 0.99) FROM t WHERE isfinite(feat_e_1::DOUBLE)) AS hi_feat_e_1, (SELECT quantile_cont(feat_e_2::DOUBLE, 0.01) FROM t WHERE isfinite(feat_e_2::DOUBLE)) AS lo_feat_e_2, (SELECT quantile_cont(feat_e_2::DOUBLE, 0.99) FROM t WHERE isfinite(feat_e_2::DOUBLE)) AS hi_feat_e_2, (SELECT quantile_cont(feat_e_3::DOUBLE, 0.01) FROM t WHERE isfinite(feat_e_3::DOUBLE)) AS lo_feat_e_3, (SELECT quantile_cont(feat_e_3::DOUBLE, 0.99) FROM t WHERE isfinite(feat_e_3::DOUBLE)) AS hi_feat_e_3, (SELECT quantile_cont(feat_e_4::DOUBLE, 0.01) FROM t WHERE isfinite(feat_e_4::DOUBLE)) AS lo_feat_e_4, (SELECT quantile_cont(feat_e_4::DOUBLE, 0.99) FROM t WHERE isfinite(feat_e_4::DOUBLE)) AS hi_feat_e_4, (SELECT quantile_cont(history_a_1::DOUBLE, 0.01) FROM t WHERE isfinite(history_a_1::DOUBLE)) AS lo_history_a_1, (SELECT quantile_cont(history_a_1::DOUBLE, 0.99) FROM t WHERE isfinite(history_a_1::DOUBLE)) AS hi_history_a_1, (SELECT quantile_cont(history_a_2::DOUBLE, 0.01) FROM t WHERE isfinite(history_a_2::DOUBLE)) AS lo_history_a_2, (SELECT quantile_cont(history_a_2::DOUBLE, 0.99) FROM t WHERE isfinite(history_a_2::DOUBLE)) AS hi_history_a_2, (SELECT quantile_cont(history_a_3::DOUBLE, 0.01) FROM t WHERE isfinite(history_a_3::DOUBLE)) AS lo_history_a_3, (SELECT quantile_cont(history_a_3::DOUBLE, 0.99) FROM t WHERE isfinite(history_a_3::DOUBLE)) AS hi_history_a_3, (SELECT quantile_cont(history_b_1::DOUBLE, 0.01) FROM t WHERE isfinite(history_b_1::DOUBLE)) AS lo_history_b_1, (SELECT quantile_cont(history_b_1::DOUBLE, 0.99) FROM t WHERE isfinite(history_b_1::DOUBLE)) AS hi_history_b_1, (SELECT quantile_cont(history_b_2::DOUBLE, 0.01) FROM t WHERE isfinite(history_b_2::DOUBLE)) AS lo_history_b_2, (SELECT quantile_cont(history_b_2::DOUBLE, 0.99) FROM t WHERE isfinite(history_b_2::DOUBLE)) AS hi_history_b_2)
SELECT ID, CASE WHEN l_feat_1 IS NULL OR (l_feat_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_l_feat_1 IS NULL THEN l_feat_1::DOUBLE WHEN l_feat_1::DOUBLE < lo_l_feat_1 THEN lo_l_feat_1 WHEN l_feat_1::DOUBLE > hi_l_feat_1 THEN hi_l_feat_1 ELSE l_feat_1::DOUBLE END AS l_feat_1, CASE WHEN l_feat_2 IS NULL OR (l_feat_2::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_l_feat_2 IS NULL THEN l_feat_2::DOUBLE WHEN l_feat_2::DOUBLE < lo_l_feat_2 THEN lo_l_feat_2 WHEN l_feat_2::DOUBLE > hi_l_feat_2 THEN hi_l_feat_2 ELSE l_feat_2::DOUBLE END AS l_feat_2, CASE WHEN l_feat_14 IS NULL OR (l_feat_14::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_l_feat_14 IS NULL THEN l_feat_14::DOUBLE WHEN l_feat_14::DOUBLE < lo_l_feat_14 THEN lo_l_feat_14 WHEN l_feat_14::DOUBLE > hi_l_feat_14 THEN hi_l_feat_14 ELSE l_feat_14::DOUBLE END AS l_feat_14, CASE WHEN feat_a_1 IS NULL OR (feat_a_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_a_1 IS NULL THEN feat_a_1::DOUBLE WHEN feat_a_1::DOUBLE < lo_feat_a_1 THEN lo_feat_a_1 WHEN feat_a_1::DOUBLE > hi_feat_a_1 THEN hi_feat_a_1 ELSE feat_a_1::DOUBLE END AS feat_a_1, CASE WHEN feat_a_2 IS NULL OR (feat_a_2::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_a_2 IS NULL THEN feat_a_2::DOUBLE WHEN feat_a_2::DOUBLE < lo_feat_a_2 THEN lo_feat_a_2 WHEN feat_a_2::DOUBLE > hi_feat_a_2 THEN hi_feat_a_2 ELSE feat_a_2::DOUBLE END AS feat_a_2, CASE WHEN feat_a_3 IS NULL OR (feat_a_3::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_a_3 IS NULL THEN feat_a_3::DOUBLE WHEN feat_a_3::DOUBLE < lo_feat_a_3 THEN lo_feat_a_3 WHEN feat_a_3::DOUBLE > hi_feat_a_3 THEN hi_feat_a_3 ELSE feat_a_3::DOUBLE END AS feat_a_3, CASE WHEN feat_b_1 IS NULL OR (feat_b_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_b_1 IS NULL THEN feat_b_1::DOUBLE WHEN feat_b_1::DOUBLE < lo_feat_b_1 THEN lo_feat_b_1 WHEN feat_b_1::DOUBLE > hi_feat_b_1 THEN hi_feat_b_1 ELSE feat_b_1::DOUBLE END AS feat_b_1, CASE WHEN feat_c_1 IS NULL OR (feat_c_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_c_1 IS NULL THEN feat_c_1::DOUBLE WHEN feat_c_1::DOUBLE < lo_feat_c_1 THEN lo_feat_c_1 WHEN feat_c_1::DOUBLE > hi_feat_c_1 THEN hi_feat_c_1 ELSE feat_c_1::DOUBLE END AS feat_c_1, CASE WHEN feat_c_2 IS NULL OR (feat_c_2::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_c_2 IS NULL THEN feat_c_2::DOUBLE WHEN feat_c_2::DOUBLE < lo_feat_c_2 THEN lo_feat_c_2 WHEN feat_c_2::DOUBLE > hi_feat_c_2 THEN hi_feat_c_2 ELSE feat_c_2::DOUBLE END AS feat_c_2, CASE WHEN feat_d_1 IS NULL OR (feat_d_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_d_1 IS NULL THEN feat_d_1::DOUBLE WHEN feat_d_1::DOUBLE < lo_feat_d_1 THEN lo_feat_d_1 WHEN feat_d_1::DOUBLE > hi_feat_d_1 THEN hi_feat_d_1 ELSE feat_d_1::DOUBLE END AS feat_d_1, CASE WHEN feat_e_1 IS NULL OR (feat_e_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_e_1 IS NULL THEN feat_e_1::DOUBLE WHEN feat_e_1::DOUBLE < lo_feat_e_1 THEN lo_feat_e_1 WHEN feat_e_1::DOUBLE > hi_feat_e_1 THEN hi_feat_e_1 ELSE feat_e_1::DOUBLE END AS feat_e_1, CASE WHEN feat_e_2 IS NULL OR (feat_e_2::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_e_2 IS NULL THEN feat_e_2::DOUBLE WHEN feat_e_2::DOUBLE < lo_feat_e_2 THEN lo_feat_e_2 WHEN feat_e_2::DOUBLE > hi_feat_e_2 THEN hi_feat_e_2 ELSE feat_e_2::DOUBLE END AS feat_e_2, CASE WHEN feat_e_3 IS NULL OR (feat_e_3::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_e_3 IS NULL THEN feat_e_3::DOUBLE WHEN feat_e_3::DOUBLE < lo_feat_e_3 THEN lo_feat_e_3 WHEN feat_e_3::DOUBLE > hi_feat_e_3 THEN hi_feat_e_3 ELSE feat_e_3::DOUBLE END AS feat_e_3, CASE WHEN feat_e_4 IS NULL OR (feat_e_4::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_feat_e_4 IS NULL THEN feat_e_4::DOUBLE WHEN feat_e_4::DOUBLE < lo_feat_e_4 THEN lo_feat_e_4 WHEN feat_e_4::DOUBLE > hi_feat_e_4 THEN hi_feat_e_4 ELSE feat_e_4::DOUBLE END AS feat_e_4, CASE WHEN history_a_1 IS NULL OR (history_a_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_history_a_1 IS NULL THEN history_a_1::DOUBLE WHEN history_a_1::DOUBLE < lo_history_a_1 THEN lo_history_a_1 WHEN history_a_1::DOUBLE > hi_history_a_1 THEN hi_history_a_1 ELSE history_a_1::DOUBLE END AS history_a_1, CASE WHEN history_a_2 IS NULL OR (history_a_2::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_history_a_2 IS NULL THEN history_a_2::DOUBLE WHEN history_a_2::DOUBLE < lo_history_a_2 THEN lo_history_a_2 WHEN history_a_2::DOUBLE > hi_history_a_2 THEN hi_history_a_2 ELSE history_a_2::DOUBLE END AS history_a_2, CASE WHEN history_a_3 IS NULL OR (history_a_3::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_history_a_3 IS NULL THEN history_a_3::DOUBLE WHEN history_a_3::DOUBLE < lo_history_a_3 THEN lo_history_a_3 WHEN history_a_3::DOUBLE > hi_history_a_3 THEN hi_history_a_3 ELSE history_a_3::DOUBLE END AS history_a_3, CASE WHEN history_b_1 IS NULL OR (history_b_1::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_history_b_1 IS NULL THEN history_b_1::DOUBLE WHEN history_b_1::DOUBLE < lo_history_b_1 THEN lo_history_b_1 WHEN history_b_1::DOUBLE > hi_history_b_1 THEN hi_history_b_1 ELSE history_b_1::DOUBLE END AS history_b_1, CASE WHEN history_b_2 IS NULL OR (history_b_2::VARCHAR ILIKE '%nan%') THEN NULL WHEN lo_history_b_2 IS NULL THEN history_b_2::DOUBLE WHEN history_b_2::DOUBLE < lo_history_b_2 THEN lo_history_b_2 WHEN history_b_2::DOUBLE > hi_history_b_2 THEN hi_history_b_2 ELSE history_b_2::DOUBLE END AS history_b_2 FROM t, b
