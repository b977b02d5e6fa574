-- Weight in 0..1 (21 points) of trees vs sequence minimising OOF log loss on common rows.
WITH t AS (SELECT ID, clicked, least(greatest(CASE WHEN p::VARCHAR ILIKE '%nan%' THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p1 FROM model_predictions WHERE split = 'oof' AND model = 'trees'),
s AS (SELECT ID, least(greatest(CASE WHEN p::VARCHAR ILIKE '%nan%' THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p2 FROM model_predictions WHERE split = 'oof' AND model = 'sequence'),
c AS (SELECT t.ID, coalesce(t.clicked, 0) AS y, p1, p2 FROM t JOIN s ON t.ID = s.ID),
g AS (SELECT round(0.05 * i, 10) AS w FROM range(21) r(i)),
b AS (SELECT w, y, least(greatest(w * p1 + (1 - w) * p2, 1e-7), 1 - 1e-7) AS b FROM c, g),
l AS (SELECT w, avg(CASE WHEN y = 1 THEN -ln(b) ELSE -ln(1 - b) END) AS logloss FROM b GROUP BY w)
SELECT first(w ORDER BY logloss, w) AS w, min(logloss) AS logloss, (SELECT count(*) FROM c)::BIGINT AS rows FROM l
