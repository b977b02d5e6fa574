-- Each model's test prediction (NaN ignored) on every template ID.
WITH m AS (SELECT ID,
                  avg(p) FILTER (WHERE model = 'trees' AND NOT (p::VARCHAR ILIKE '%nan%')) AS p_trees,
                  avg(p) FILTER (WHERE model = 'sequence' AND NOT (p::VARCHAR ILIKE '%nan%')) AS p_sequence
           FROM model_predictions WHERE split = 'test' GROUP BY ID)
SELECT s.ID, m.p_trees, m.p_sequence FROM submission_template s LEFT JOIN m ON s.ID = m.ID
