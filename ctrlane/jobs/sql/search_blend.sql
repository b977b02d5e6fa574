-- Weight in 0..1 (41 points) maximising AP/2 + 1/(2(1 + WLL)) of the blend on common OOF rows.
WITH t AS (SELECT ID, clicked, least(greatest(CASE WHEN p::VARCHAR ILIKE '%nan%' THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p1 FROM model_predictions WHERE split = 'oof' AND model = 'trees'),
s AS (SELECT ID, least(greatest(CASE WHEN p::VARCHAR ILIKE '%nan%' THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p2 FROM model_predictions WHERE split = 'oof' AND model = 'sequence'),
c AS (SELECT coalesce(t.clicked, 0) AS y, p1, p2 FROM t JOIN s ON t.ID = s.ID),
g AS (SELECT round(0.025 * i, 10) AS w FROM range(41) r(i)),
b AS (SELECT w, y, w * p1 + (1 - w) * p2 AS p FROM c, g),
k AS (SELECT w, p, sum(y)::DOUBLE AS pos, (count(*) - sum(y))::DOUBLE AS neg FROM b GROUP BY w, p),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY w ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpos,
               sum(neg) OVER (PARTITION BY w ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cneg,
               sum(pos) OVER (PARTITION BY w) AS tp, sum(neg) OVER (PARTITION BY w) AS tn FROM k),
ap AS (SELECT w, CASE WHEN any_value(tp) = 0 OR any_value(tn) = 0 THEN 0.0 ELSE sum(pos / tp * cpos / (cpos + cneg)) END AS ap FROM cum GROUP BY w),
ll AS (SELECT w, CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y <> 1) > 0
                      THEN avg(-ln(p)) FILTER (WHERE y = 1) / 2 + avg(-ln(1 - p)) FILTER (WHERE y <> 1) / 2
                      ELSE avg(CASE WHEN y = 1 THEN -ln(p) ELSE -ln(1 - p) END) END AS wll FROM b GROUP BY w),
sc AS (SELECT ap.w, ap.ap / 2 + 1 / (2 * (1 + ll.wll)) AS score FROM ap JOIN ll ON ap.w = ll.w)
SELECT first(w ORDER BY score DESC, w) AS w, max(score) AS score, (SELECT count(*) FROM c)::BIGINT AS rows FROM sc
