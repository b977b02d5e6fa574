-- Distinct non-NaN values and share of (near) whole numbers per float column.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
l AS (UNPIVOT (SELECT l_feat_1::DOUBLE AS l_feat_1, l_feat_2::DOUBLE AS l_feat_2, l_feat_14::DOUBLE AS l_feat_14, feat_a_1::DOUBLE AS feat_a_1, feat_a_2::DOUBLE AS feat_a_2, feat_a_3::DOUBLE AS feat_a_3, feat_b_1::DOUBLE AS feat_b_1, feat_c_1::DOUBLE AS feat_c_1, feat_c_2::DOUBLE AS feat_c_2, feat_d_1::DOUBLE AS feat_d_1, feat_e_1::DOUBLE AS feat_e_1, feat_e_2::DOUBLE AS feat_e_2, feat_e_3::DOUBLE AS feat_e_3, feat_e_4::DOUBLE AS feat_e_4, history_a_1::DOUBLE AS history_a_1, history_a_2::DOUBLE AS history_a_2, history_a_3::DOUBLE AS history_a_3, history_b_1::DOUBLE AS history_b_1, history_b_2::DOUBLE AS history_b_2 FROM t) ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT "column", count(DISTINCT v)::BIGINT AS distinct_count,
       avg(CASE WHEN isfinite(v) AND abs(v - round_even(v, 0)) <= 1e-6 THEN 1.0 ELSE 0.0 END) AS integer_share,
       count(DISTINCT v) <= 5000 AND avg(CASE WHEN isfinite(v) AND abs(v - round_even(v, 0)) <= 1e-6 THEN 1.0 ELSE 0.0 END) >= 0.999 AS is_categorical
FROM l WHERE NOT (v::VARCHAR ILIKE '%nan%') GROUP BY "column"
