-- Spearman correlation (Pearson of average ranks) of the two models' OOF predictions on common rows.
WITH t AS (SELECT ID, p AS p1 FROM model_predictions WHERE split = 'oof' AND model = 'trees' AND NOT p::VARCHAR ILIKE '%nan%'),
s AS (SELECT ID, p AS p2 FROM model_predictions WHERE split = 'oof' AND model = 'sequence' AND NOT p::VARCHAR ILIKE '%nan%'),
c AS (SELECT p1, p2 FROM t JOIN s ON t.ID = s.ID),
r AS (SELECT rank() OVER (ORDER BY p1) + (count(*) OVER (PARTITION BY p1) - 1) / 2.0 AS r1,
             rank() OVER (ORDER BY p2) + (count(*) OVER (PARTITION BY p2) - 1) / 2.0 AS r2 FROM c)
SELECT count(*)::BIGINT AS rows,
       CASE WHEN count(*) >= 2 AND stddev_pop(r1) > 0 AND stddev_pop(r2) > 0 THEN covar_pop(r1, r2) / (stddev_pop(r1) * stddev_pop(r2)) END AS spearman
FROM r
