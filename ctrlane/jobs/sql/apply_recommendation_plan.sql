-- Recommended columns kept unless flagged for dropping, clipped (lower then upper) and imputed
-- by the named strategy over clipped non-null training values (unknown or null strategy: median).
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
l AS (UNPIVOT (SELECT ID, coalesce(l_feat_1::DOUBLE, 'NaN'::DOUBLE) AS l_feat_1, coalesce(l_feat_2::DOUBLE, 'NaN'::DOUBLE) AS l_feat_2, coalesce(l_feat_14::DOUBLE, 'NaN'::DOUBLE) AS l_feat_14, coalesce(feat_a_1::DOUBLE, 'NaN'::DOUBLE) AS feat_a_1, coalesce(feat_a_2::DOUBLE, 'NaN'::DOUBLE) AS feat_a_2, coalesce(feat_a_3::DOUBLE, 'NaN'::DOUBLE) AS feat_a_3, coalesce(feat_b_1::DOUBLE, 'NaN'::DOUBLE) AS feat_b_1, coalesce(feat_c_1::DOUBLE, 'NaN'::DOUBLE) AS feat_c_1, coalesce(feat_c_2::DOUBLE, 'NaN'::DOUBLE) AS feat_c_2, coalesce(feat_d_1::DOUBLE, 'NaN'::DOUBLE) AS feat_d_1, coalesce(feat_e_1::DOUBLE, 'NaN'::DOUBLE) AS feat_e_1, coalesce(feat_e_2::DOUBLE, 'NaN'::DOUBLE) AS feat_e_2, coalesce(feat_e_3::DOUBLE, 'NaN'::DOUBLE) AS feat_e_3, coalesce(feat_e_4::DOUBLE, 'NaN'::DOUBLE) AS feat_e_4, coalesce(history_a_1::DOUBLE, 'NaN'::DOUBLE) AS history_a_1, coalesce(history_a_2::DOUBLE, 'NaN'::DOUBLE) AS history_a_2, coalesce(history_a_3::DOUBLE, 'NaN'::DOUBLE) AS history_a_3, coalesce(history_b_1::DOUBLE, 'NaN'::DOUBLE) AS history_b_1, coalesce(history_b_2::DOUBLE, 'NaN'::DOUBLE) AS history_b_2 FROM t) ON COLUMNS(* EXCLUDE (ID)) INTO NAME col VALUE v),
r AS (SELECT "column" AS col, clip_lower AS lo, clip_upper AS hi,
             CASE WHEN impute_strategy IN ('mean', 'median', 'mode', 'min', 'max', 'zero', 'none') OR impute_strategy LIKE 'const:%'
                  THEN impute_strategy ELSE 'median' END AS strat
      FROM column_recommendations WHERE lower(trim(coalesce(drop_recommended, ''))) NOT IN ('true', '1')),
c1 AS (SELECT l.ID, l.col, r.strat, CASE WHEN l.v::VARCHAR ILIKE '%nan%' THEN NULL ELSE l.v END AS x, r.lo, r.hi
       FROM l JOIN r ON l.col = r.col),
c2 AS (SELECT ID, col, strat, CASE WHEN lo IS NOT NULL AND x < lo THEN lo ELSE x END AS x, hi FROM c1),
c3 AS (SELECT ID, col, strat, CASE WHEN hi IS NOT NULL AND x > hi THEN hi ELSE x END AS x FROM c2),
md AS (SELECT col, first(x ORDER BY n DESC, x) AS mode FROM (SELECT col, x, count(*) AS n FROM c3 WHERE x IS NOT NULL GROUP BY col, x) GROUP BY col),
st AS (SELECT col, avg(x) AS mean, quantile_cont(x, 0.5) AS median, min(x) AS mn, max(x) AS mx FROM c3 WHERE x IS NOT NULL GROUP BY col),
f AS (SELECT c3.ID, c3.col,
             coalesce(c3.x, CASE WHEN strat = 'mean' THEN st.mean WHEN strat = 'median' THEN st.median WHEN strat = 'mode' THEN md.mode
                                 WHEN strat = 'min' THEN st.mn WHEN strat = 'max' THEN st.mx WHEN strat = 'zero' THEN 0.0
                                 WHEN strat LIKE 'const:%' THEN TRY_CAST(trim(substr(strat, 7)) AS DOUBLE) END) AS y
      FROM c3 LEFT JOIN st ON st.col = c3.col LEFT JOIN md ON md.col = c3.col)
SELECT ID, max(y) FILTER (WHERE col = 'l_feat_2') AS l_feat_2, max(y) FILTER (WHERE col = 'feat_a_1') AS feat_a_1, max(y) FILTER (WHERE col = 'feat_a_2') AS feat_a_2, max(y) FILTER (WHERE col = 'feat_a_3') AS feat_a_3, max(y) FILTER (WHERE col = 'feat_b_1') AS feat_b_1, max(y) FILTER (WHERE col = 'feat_d_1') AS feat_d_1, max(y) FILTER (WHERE col = 'feat_e_1') AS feat_e_1, max(y) FILTER (WHERE col = 'feat_e_2') AS feat_e_2, max(y) FILTER (WHERE col = 'feat_e_3') AS feat_e_3, max(y) FILTER (WHERE col = 'feat_e_4') AS feat_e_4, max(y) FILTER (WHERE col = 'history_a_2') AS history_a_2, max(y) FILTER (WHERE col = 'history_a_3') AS history_a_3, max(y) FILTER (WHERE col = 'history_b_1') AS history_b_1, max(y) FILTER (WHERE col = 'history_b_2') AS history_b_2 FROM f GROUP BY ID
