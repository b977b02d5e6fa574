-- Per model, the temperature in 0.5..3.0 (51 points) minimising OOF weighted log loss.
WITH o AS (SELECT model, coalesce(clicked, 0) AS y, least(greatest(CASE WHEN p::VARCHAR ILIKE '%nan%' THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p FROM model_predictions WHERE split = 'oof'),
g AS (SELECT round(0.5 + 0.05 * i, 10) AS T FROM range(51) r(i)),
s AS (SELECT model, T, y, 1 / (1 + exp(-ln(p / (1 - p)) / T)) AS pt FROM o, g),
w AS (SELECT model, T,
             CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y <> 1) > 0
                  THEN avg(-ln(pt)) FILTER (WHERE y = 1) / 2 + avg(-ln(1 - pt)) FILTER (WHERE y <> 1) / 2
                  ELSE avg(CASE WHEN y = 1 THEN -ln(pt) ELSE -ln(1 - pt) END) END AS wll
      FROM s GROUP BY model, T)
SELECT model, first(T ORDER BY wll, T) AS temperature, max(wll) FILTER (WHERE T = 1.0) AS wll_raw, min(wll) AS wll_calibrated
FROM w GROUP BY model
