-- Id-like, monotonic, hash-like and label-related flags per float column from its diagnostics.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
w AS (SELECT ID, coalesce(clicked, 0)::DOUBLE AS y, l_feat_1::DOUBLE AS l_feat_1, l_feat_2::DOUBLE AS l_feat_2, l_feat_14::DOUBLE AS l_feat_14, feat_a_1::DOUBLE AS feat_a_1, feat_a_2::DOUBLE AS feat_a_2, feat_a_3::DOUBLE AS feat_a_3, feat_b_1::DOUBLE AS feat_b_1, feat_c_1::DOUBLE AS feat_c_1, feat_c_2::DOUBLE AS feat_c_2, feat_d_1::DOUBLE AS feat_d_1, feat_e_1::DOUBLE AS feat_e_1, feat_e_2::DOUBLE AS feat_e_2, feat_e_3::DOUBLE AS feat_e_3, feat_e_4::DOUBLE AS feat_e_4, history_a_1::DOUBLE AS history_a_1, history_a_2::DOUBLE AS history_a_2, history_a_3::DOUBLE AS history_a_3, history_b_1::DOUBLE AS history_b_1, history_b_2::DOUBLE AS history_b_2 FROM t),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (ID, y)) INTO NAME "column" VALUE v),
f AS (SELECT * FROM l WHERE isfinite(v)),
nrows AS (SELECT count(*) AS rows FROM t),
dist AS (SELECT "column", count(DISTINCT v)::DOUBLE / any_value(nrows.rows) AS distinct_ratio FROM f, nrows GROUP BY "column"),
dg AS (SELECT "column", CAST(((trunc(v) % 10) + 10) % 10 AS INTEGER) AS d FROM f),
dc AS (SELECT "column", d, count(*) AS n FROM dg GROUP BY ALL),
dt AS (SELECT "column", count(*) AS n FROM dg GROUP BY ALL),
digits AS (SELECT g."column", avg(abs(coalesce(dc.n, 0)::DOUBLE / dt.n - 0.1)) AS dev
           FROM (SELECT DISTINCT "column" FROM f) g CROSS JOIN range(10) r(k)
           LEFT JOIN dc ON dc."column" = g."column" AND dc.d = r.k JOIN dt ON dt."column" = g."column" GROUP BY g."column"),
dd AS (SELECT "column", v - lag(v) OVER (PARTITION BY "column" ORDER BY ID) AS d FROM f),
mono AS (SELECT "column", CASE WHEN count(d) >= 2 THEN (count(*) FILTER (WHERE d >= 0))::DOUBLE / count(d) ELSE 0.0 END AS inc,
                CASE WHEN count(d) >= 2 THEN (count(*) FILTER (WHERE d <= 0))::DOUBLE / count(d) ELSE 0.0 END AS dec FROM dd GROUP BY "column"),
rk AS (SELECT "column", y, v, rank() OVER (PARTITION BY "column" ORDER BY v) + (count(*) OVER (PARTITION BY "column", v) - 1) / 2.0 AS ar FROM f),
corr AS (SELECT "column",
                CASE WHEN count(*) >= 100 AND stddev_pop(v) > 0 AND stddev_pop(y) > 0 THEN covar_pop(v, y) / (stddev_pop(v) * stddev_pop(y)) END AS pearson,
                CASE WHEN count(*) >= 100 AND stddev_pop(ar) > 0 AND stddev_pop(y) > 0 THEN covar_pop(ar, y) / (stddev_pop(ar) * stddev_pop(y)) END AS rank_pearson
         FROM rk GROUP BY "column"),
h AS (SELECT dist."column", dist.distinct_ratio > 0.95 AS id_like, mono.inc > 0.98 OR mono.dec > 0.98 AS monotonic,
             digits.dev < 0.02 AND dist.distinct_ratio > 0.5 AS hash_like,
             abs(coalesce(corr.pearson, 0)) > 0.05 OR abs(coalesce(corr.rank_pearson, 0)) > 0.05 AS related
      FROM dist JOIN digits ON dist."column" = digits."column" JOIN mono ON dist."column" = mono."column"
      JOIN corr ON dist."column" = corr."column")
SELECT "column", id_like, monotonic, hash_like, related, NOT (id_like OR monotonic OR hash_like OR related) AS no_structure FROM h
