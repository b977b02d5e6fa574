-- Population std of the means of 20 consecutive equal chunks of finite values in ID order.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
w AS (SELECT ID, l_feat_1::DOUBLE AS l_feat_1, l_feat_2::DOUBLE AS l_feat_2, l_feat_14::DOUBLE AS l_feat_14, feat_a_1::DOUBLE AS feat_a_1, feat_a_2::DOUBLE AS feat_a_2, feat_a_3::DOUBLE AS feat_a_3, feat_b_1::DOUBLE AS feat_b_1, feat_c_1::DOUBLE AS feat_c_1, feat_c_2::DOUBLE AS feat_c_2, feat_d_1::DOUBLE AS feat_d_1, feat_e_1::DOUBLE AS feat_e_1, feat_e_2::DOUBLE AS feat_e_2, feat_e_3::DOUBLE AS feat_e_3, feat_e_4::DOUBLE AS feat_e_4, history_a_1::DOUBLE AS history_a_1, history_a_2::DOUBLE AS history_a_2, history_a_3::DOUBLE AS history_a_3, history_b_1::DOUBLE AS history_b_1, history_b_2::DOUBLE AS history_b_2 FROM t),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (ID)) INTO NAME "column" VALUE v),
r AS (SELECT "column", v, row_number() OVER (PARTITION BY "column" ORDER BY ID) - 1 AS r,
             count(*) OVER (PARTITION BY "column") AS n FROM l WHERE isfinite(v)),
m AS (SELECT "column", r // (n // 20) AS chunk, avg(v) AS m FROM r WHERE n >= 20 AND r < 20 * (n // 20) GROUP BY ALL),
s AS (SELECT "column", stddev_pop(m) AS std_of_means FROM m GROUP BY "column"),
n AS (SELECT "column", (count(*) // 20)::BIGINT AS chunk_size FROM r GROUP BY "column")
SELECT n."column", n.chunk_size, s.std_of_means FROM n LEFT JOIN s ON n."column" = s."column"
