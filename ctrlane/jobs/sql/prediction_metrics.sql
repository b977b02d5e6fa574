-- Per (model, fold) and per model pooled (fold null): AP over distinct scores, AUC
-- with ties as half, weighted and plain log loss, composite score, range, prevalence.
WITH o AS (SELECT model, fold, coalesce(clicked, 0) AS y,
                  least(greatest(CASE WHEN (p::VARCHAR ILIKE '%nan%') THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p
           FROM model_predictions WHERE split = 'oof'),
g AS (SELECT model, fold, y, p FROM o UNION ALL SELECT model, NULL, y, p FROM o),
c AS (SELECT model, fold, p, sum(y)::DOUBLE AS pos, (count(*) - sum(y))::DOUBLE AS neg FROM g GROUP BY model, fold, p),
cum AS (SELECT *, sum(pos) OVER w AS cpos, sum(neg) OVER w AS cneg,
               sum(pos) OVER (PARTITION BY model, fold) AS tp, sum(neg) OVER (PARTITION BY model, fold) AS tn
        FROM c WINDOW w AS (PARTITION BY model, fold ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT model, fold,
             CASE WHEN any_value(tp) = 0 OR any_value(tn) = 0 THEN 0.0 ELSE sum(pos / tp * cpos / (cpos + cneg)) END AS ap,
             CASE WHEN any_value(tp) = 0 OR any_value(tn) = 0 THEN NULL
                  ELSE sum(pos * (tn - cneg + neg / 2)) / (any_value(tp) * any_value(tn)) END AS auc
      FROM cum GROUP BY model, fold),
l AS (SELECT model, fold, count(*)::BIGINT AS rows, sum(y)::BIGINT AS positives,
             avg(-ln(p)) FILTER (WHERE y = 1) AS l1, avg(-ln(1 - p)) FILTER (WHERE y <> 1) AS l0,
             avg(CASE WHEN y = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS logloss, min(p) AS p_min, max(p) AS p_max
      FROM g GROUP BY model, fold),
m AS (SELECT l.*, r.ap, r.auc,
             CASE WHEN l1 IS NOT NULL AND l0 IS NOT NULL THEN l1 / 2 + l0 / 2 ELSE logloss END AS wll
      FROM l JOIN r ON l.model = r.model AND l.fold IS NOT DISTINCT FROM r.fold)
SELECT model, fold, rows, positives, positives::DOUBLE / rows AS prevalence, ap, auc, wll, logloss,
       ap / 2 + 1 / (2 * (1 + wll)) AS score, p_min, p_max
FROM m
