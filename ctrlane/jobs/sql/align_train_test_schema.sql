-- Distinct train rows and test rows under the train column order; test clicked null.
WITH t AS (SELECT * FROM train_impressions QUALIFY row_number() OVER (PARTITION BY ID) = 1)
SELECT 'train' AS source, ID, gender, age_group, inventory_id, day_of_week, hour, seq, l_feat_1, l_feat_2, l_feat_14,
       feat_a_1, feat_a_2, feat_a_3, feat_b_1, feat_c_1, feat_c_2, feat_d_1, feat_e_1, feat_e_2, feat_e_3, feat_e_4,
       history_a_1, history_a_2, history_a_3, history_b_1, history_b_2, event_time::TIMESTAMP AS event_time, clicked FROM t
UNION ALL
SELECT 'test', ID, gender, age_group, inventory_id, day_of_week, hour, seq, l_feat_1, l_feat_2, l_feat_14,
       feat_a_1, feat_a_2, feat_a_3, feat_b_1, feat_c_1, feat_c_2, feat_d_1, feat_e_1, feat_e_2, feat_e_3, feat_e_4,
       history_a_1, history_a_2, history_a_3, history_b_1, history_b_2, event_time::TIMESTAMP, NULL::TINYINT FROM test_impressions
