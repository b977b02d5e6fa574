-- Floor-modulo last digit of the truncated value per float column, all ten digits.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
l AS (UNPIVOT (SELECT l_feat_1::DOUBLE AS l_feat_1, l_feat_2::DOUBLE AS l_feat_2, l_feat_14::DOUBLE AS l_feat_14, feat_a_1::DOUBLE AS feat_a_1, feat_a_2::DOUBLE AS feat_a_2, feat_a_3::DOUBLE AS feat_a_3, feat_b_1::DOUBLE AS feat_b_1, feat_c_1::DOUBLE AS feat_c_1, feat_c_2::DOUBLE AS feat_c_2, feat_d_1::DOUBLE AS feat_d_1, feat_e_1::DOUBLE AS feat_e_1, feat_e_2::DOUBLE AS feat_e_2, feat_e_3::DOUBLE AS feat_e_3, feat_e_4::DOUBLE AS feat_e_4, history_a_1::DOUBLE AS history_a_1, history_a_2::DOUBLE AS history_a_2, history_a_3::DOUBLE AS history_a_3, history_b_1::DOUBLE AS history_b_1, history_b_2::DOUBLE AS history_b_2 FROM t) ON COLUMNS(*) INTO NAME "column" VALUE v),
f AS (SELECT "column", CAST(((trunc(v) % 10) + 10) % 10 AS INTEGER) AS d FROM l WHERE isfinite(v)),
c AS (SELECT "column", d, count(*) AS n FROM f GROUP BY ALL),
tot AS (SELECT "column", count(*) AS n FROM f GROUP BY ALL),
cols AS (SELECT DISTINCT "column" FROM l),
g AS (SELECT "column", CAST(range AS INTEGER) AS last_digit FROM cols, range(10))
SELECT g."column", g.last_digit, coalesce(c.n, 0)::BIGINT AS count,
       CASE WHEN coalesce(tot.n, 0) > 0 THEN coalesce(c.n, 0)::DOUBLE / tot.n ELSE 0.0 END AS share
FROM g LEFT JOIN c ON g."column" = c."column" AND g.last_digit = c.d LEFT JOIN tot ON g."column" = tot."column"
