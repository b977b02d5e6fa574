-- Blend weight in 0.1..0.9 (33 points) maximising score - lambda (w - w0)^2, shrunk toward the better
-- model; falls back to that model when the blend trails it by more than 1e-6.
WITH t AS (SELECT ID, clicked, least(greatest(CASE WHEN p::VARCHAR ILIKE '%nan%' THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p1 FROM model_predictions WHERE split = 'oof' AND model = 'trees'),
s AS (SELECT ID, least(greatest(CASE WHEN p::VARCHAR ILIKE '%nan%' THEN 0.5 ELSE p END, 1e-6), 1 - 1e-6) AS p2 FROM model_predictions WHERE split = 'oof' AND model = 'sequence'),
c AS (SELECT coalesce(t.clicked, 0) AS y, p1, p2 FROM t JOIN s ON t.ID = s.ID),
rk AS (SELECT rank() OVER (ORDER BY p1) + (count(*) OVER (PARTITION BY p1) - 1) / 2.0 AS r1,
              rank() OVER (ORDER BY p2) + (count(*) OVER (PARTITION BY p2) - 1) / 2.0 AS r2 FROM c),
rho AS (SELECT coalesce(CASE WHEN count(*) >= 2 AND stddev_pop(r1) > 0 AND stddev_pop(r2) > 0
                             THEN covar_pop(r1, r2) / (stddev_pop(r1) * stddev_pop(r2)) END, 0.0) AS rho,
               count(*) AS n FROM rk),
g AS (SELECT round(0.1 + 0.025 * i, 10) AS w FROM range(33) r(i) UNION SELECT 0.0 UNION SELECT 1.0),
b AS (SELECT w, y, w * p1 + (1 - w) * p2 AS p FROM c, g),
k AS (SELECT w, p, sum(y)::DOUBLE AS pos, (count(*) - sum(y))::DOUBLE AS neg FROM b GROUP BY w, p),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY w ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpos,
               sum(neg) OVER (PARTITION BY w ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cneg,
               sum(pos) OVER (PARTITION BY w) AS tp, sum(neg) OVER (PARTITION BY w) AS tn FROM k),
ap AS (SELECT w, CASE WHEN any_value(tp) = 0 OR any_value(tn) = 0 THEN 0.0 ELSE sum(pos / tp * cpos / (cpos + cneg)) END AS ap FROM cum GROUP BY w),
ll AS (SELECT w, CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y <> 1) > 0
                      THEN avg(-ln(p)) FILTER (WHERE y = 1) / 2 + avg(-ln(1 - p)) FILTER (WHERE y <> 1) / 2
                      ELSE avg(CASE WHEN y = 1 THEN -ln(p) ELSE -ln(1 - p) END) END AS wll FROM b GROUP BY w),
sc AS (SELECT ap.w, ap.ap / 2 + 1 / (2 * (1 + ll.wll)) AS score FROM ap JOIN ll ON ap.w = ll.w),
base AS (SELECT (SELECT score FROM sc WHERE w = 1.0) AS s1, (SELECT score FROM sc WHERE w = 0.0) AS s2, rho.rho, rho.n FROM rho),
par AS (SELECT *, CASE WHEN s1 > s2 THEN 1.0 ELSE 0.0 END AS w0, 5 * greatest(0.0, 1 - rho) / greatest(1.0, sqrt(n)) AS lam FROM base),
best AS (SELECT first(sc.w ORDER BY sc.score - par.lam * (sc.w - par.w0) * (sc.w - par.w0) DESC, sc.w) AS w
         FROM sc, par WHERE sc.w BETWEEN 0.1 AND 0.9),
fin AS (SELECT CASE WHEN (SELECT score FROM sc WHERE sc.w = best.w) < greatest(par.s1, par.s2) - 1e-6 THEN par.w0 ELSE best.w END AS w,
               (SELECT score FROM sc WHERE sc.w = best.w) < greatest(par.s1, par.s2) - 1e-6 AS fallback, par.rho
        FROM best, par)
SELECT fin.w, (SELECT score FROM sc WHERE sc.w = fin.w) AS score, fin.rho, fin.fallback FROM fin
