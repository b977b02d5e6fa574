-- Spread of each model's metrics over folds and seeds.
WITH l AS (SELECT model, seed, m.metric, CASE WHEN m.v::VARCHAR <> 'nan' THEN m.v END AS v FROM (
        SELECT model, seed, unnest([{metric: 'ap', v: ap::DOUBLE}, {metric: 'wll', v: wll::DOUBLE}, {metric: 'score', v: score::DOUBLE}]) AS m FROM run_metrics)),
s AS (SELECT model, metric, seed, avg(v) AS mean, stddev_samp(v) AS sd FROM l GROUP BY ALL),
f AS (SELECT model, metric, count(mean) AS seeds, avg(sd) AS fold_std, stddev_samp(mean) AS seed_std FROM s GROUP BY ALL)
SELECT model, metric, any_value(seeds) AS seeds, count(v) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max,
       any_value(fold_std) AS fold_std, any_value(seed_std) AS seed_std
FROM l JOIN f USING (model, metric) GROUP BY model, metric
