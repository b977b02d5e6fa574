-- Shifted log1p, signed log1p and clamped-shift log1p of three skewed columns.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
m AS (SELECT (SELECT min(feat_a_1::DOUBLE) FROM t WHERE isfinite(feat_a_1::DOUBLE)) AS ma,
             (SELECT min(feat_e_3::DOUBLE) FROM t WHERE isfinite(feat_e_3::DOUBLE)) AS me),
x AS (SELECT ID,
             CASE WHEN feat_a_1::VARCHAR ILIKE '%nan%' THEN NULL ELSE feat_a_1::DOUBLE END AS a,
             CASE WHEN feat_e_2::VARCHAR ILIKE '%nan%' THEN NULL ELSE feat_e_2::DOUBLE END AS e2,
             CASE WHEN feat_e_3::VARCHAR ILIKE '%nan%' THEN NULL ELSE feat_e_3::DOUBLE END AS e3 FROM t)
SELECT ID,
       ln(1 + a + CASE WHEN m.ma < 0 THEN -m.ma ELSE 0 END) AS feat_a_1_log1p,
       sign(e2) * ln(1 + abs(e2)) AS feat_e_2_slog1p,
       CASE WHEN e3 IS NULL THEN NULL ELSE ln(1 + greatest(e3 + CASE WHEN m.me < 0 THEN -m.me + 1e-9 ELSE 0 END, 0)) END AS feat_e_3_log1p_shift
FROM x, m
