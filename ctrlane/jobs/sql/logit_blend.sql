-- Equal-weight logit blend of fold-averaged test predictions; missing as 0.5.
WITH m AS (SELECT ID,
                  least(greatest(coalesce(avg(p) FILTER (WHERE model = 'trees' AND NOT (p::VARCHAR ILIKE '%nan%')), 0.5), 1e-6), 1 - 1e-6) AS p1,
                  least(greatest(coalesce(avg(p) FILTER (WHERE model = 'sequence' AND NOT (p::VARCHAR ILIKE '%nan%')), 0.5), 1e-6), 1 - 1e-6) AS p2
           FROM model_predictions WHERE split = 'test' GROUP BY ID)
SELECT ID, 1 / (1 + exp(-(0.5 * ln(p1 / (1 - p1)) + 0.5 * ln(p2 / (1 - p2))))) AS p FROM m
