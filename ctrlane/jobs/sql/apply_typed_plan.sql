-- Columns typed by the typed plan: numbers filled, clipped and truncated; flags 0/1; strings coded by
-- 0-based position in their category map (-1 when missing); timestamps unchanged.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1),
num AS (UNPIVOT (SELECT ID, coalesce(l_feat_1::DOUBLE, 'NaN'::DOUBLE) AS l_feat_1, coalesce(l_feat_2::DOUBLE, 'NaN'::DOUBLE) AS l_feat_2, coalesce(l_feat_14::DOUBLE, 'NaN'::DOUBLE) AS l_feat_14,
                        coalesce(feat_a_1::DOUBLE, 'NaN'::DOUBLE) AS feat_a_1, coalesce(feat_a_2::DOUBLE, 'NaN'::DOUBLE) AS feat_a_2, coalesce(feat_a_3::DOUBLE, 'NaN'::DOUBLE) AS feat_a_3,
                        coalesce(feat_b_1::DOUBLE, 'NaN'::DOUBLE) AS feat_b_1, coalesce(feat_d_1::DOUBLE, 'NaN'::DOUBLE) AS feat_d_1, coalesce(feat_e_1::DOUBLE, 'NaN'::DOUBLE) AS feat_e_1,
                        coalesce(feat_e_4::DOUBLE, 'NaN'::DOUBLE) AS feat_e_4, coalesce(history_a_1::DOUBLE, 'NaN'::DOUBLE) AS history_a_1, coalesce(history_b_1::DOUBLE, 'NaN'::DOUBLE) AS history_b_1
                 FROM t) ON COLUMNS(* EXCLUDE (ID)) INTO NAME col VALUE v),
numv AS (SELECT n.ID, n.col, p.src_type,
                CASE WHEN n.v IS NULL OR n.v::VARCHAR ILIKE '%nan%'
                     THEN coalesce(TRY_CAST(nullif(trim(p.fillna_value), '') AS DOUBLE), 0.0) ELSE n.v END AS x,
                TRY_CAST(p.clip_low AS DOUBLE) AS lo, TRY_CAST(p.clip_high AS DOUBLE) AS hi, n.v AS raw
         FROM num n JOIN typed_plan p ON p."column" = n.col),
numc AS (SELECT ID, col, src_type, raw,
                CASE WHEN hi IS NOT NULL AND (CASE WHEN lo IS NOT NULL AND x < lo THEN lo ELSE x END) > hi THEN hi
                     ELSE (CASE WHEN lo IS NOT NULL AND x < lo THEN lo ELSE x END) END AS x FROM numv),
str AS (UNPIVOT (SELECT ID, gender, age_group, inventory_id, day_of_week, hour, seq FROM t)
        ON COLUMNS(* EXCLUDE (ID)) INTO NAME col VALUE s),
strc AS (SELECT t.ID, p."column" AS col,
                coalesce(list_position(m."values", s.s) - 1, -1) AS code
         FROM t JOIN typed_plan p ON p.src_type = 'string' AND p."column" IN ('gender', 'age_group', 'inventory_id', 'day_of_week', 'hour', 'seq')
         LEFT JOIN str s ON s.ID = t.ID AND s.col = p."column"
         LEFT JOIN category_maps m ON m.map_path = p.category_map_path)
SELECT t.ID,
  (SELECT code FROM strc WHERE strc.ID = t.ID AND col = 'gender')::TINYINT AS gender,
  (SELECT code FROM strc WHERE strc.ID = t.ID AND col = 'age_group')::TINYINT AS age_group,
  (SELECT code FROM strc WHERE strc.ID = t.ID AND col = 'inventory_id')::SMALLINT AS inventory_id,
  (SELECT code FROM strc WHERE strc.ID = t.ID AND col = 'day_of_week')::TINYINT AS day_of_week,
  (SELECT code FROM strc WHERE strc.ID = t.ID AND col = 'hour')::TINYINT AS hour,
  (SELECT code FROM strc WHERE strc.ID = t.ID AND col = 'seq')::INTEGER AS seq,
  TRY_CAST(trunc((SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'l_feat_1')) AS TINYINT) AS l_feat_1,
  TRY_CAST(trunc((SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'l_feat_2')) AS SMALLINT) AS l_feat_2,
  TRY_CAST(trunc((SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'l_feat_14')) AS INTEGER) AS l_feat_14,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'feat_a_1')::FLOAT AS feat_a_1,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'feat_a_2')::FLOAT AS feat_a_2,
  (SELECT CASE WHEN raw IS NOT NULL AND NOT raw::VARCHAR ILIKE '%nan%' AND raw <> 0 THEN 1 ELSE 0 END
     FROM numc WHERE numc.ID = t.ID AND col = 'feat_a_3')::TINYINT AS feat_a_3,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'feat_b_1')::FLOAT AS feat_b_1,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'feat_d_1')::FLOAT AS feat_d_1,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'feat_e_1')::FLOAT AS feat_e_1,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'feat_e_4')::FLOAT AS feat_e_4,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'history_a_1')::FLOAT AS history_a_1,
  (SELECT x FROM numc WHERE numc.ID = t.ID AND col = 'history_b_1')::FLOAT AS history_b_1,
  t.event_time::TIMESTAMP AS event_time
FROM t
