-- History as a numeric series (finite decimals; empty as [0.0]): level, spread, differences, slope, recent windows.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
p AS (SELECT ID, list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda s: TRY_CAST(trim(s) AS DOUBLE)),
                             lambda v: v IS NOT NULL AND isfinite(v)) AS x FROM t),
x AS (SELECT ID, CASE WHEN len(x) = 0 THEN [0.0] ELSE x END AS x FROM p),
d AS (SELECT ID, x, list_transform(range(1, len(x)), lambda i: x[i + 1] - x[i]) AS d,
             list_sum(list_transform(x, lambda v, i: ((i - 1) - (len(x) - 1) / 2.0) * v)) AS sxy,
             len(x)::DOUBLE * (len(x)::DOUBLE * len(x) - 1) / 12.0 AS sxx FROM x)
SELECT ID, len(x)::INTEGER AS seq_len, list_avg(x) AS seq_mean, list_aggregate(x, 'stddev_pop') AS seq_std,
       list_min(x) AS seq_min, list_max(x) AS seq_max, x[len(x)] AS seq_last, list_sum(x) AS seq_sum,
       len(list_filter(x, lambda v: v <> 0))::INTEGER AS seq_nonzero,
       CASE WHEN len(x) >= 2 THEN list_avg(d) ELSE 0.0 END AS seq_diff_mean,
       CASE WHEN len(x) >= 2 THEN list_aggregate(d, 'stddev_pop') ELSE 0.0 END AS seq_diff_std,
       CASE WHEN len(x) >= 2 THEN x[len(x)] - x[len(x) - 1] ELSE 0.0 END AS seq_last_diff,
       CASE WHEN len(x) >= 2 THEN sxy / (sxx + 1e-9) ELSE 0.0 END AS seq_slope,
       list_avg(x[greatest(len(x) - 3 + 1, 1):]) AS seq_last3_mean, list_aggregate(x[greatest(len(x) - 3 + 1, 1):], 'stddev_pop') AS seq_last3_std, list_avg(x[greatest(len(x) - 5 + 1, 1):]) AS seq_last5_mean, list_aggregate(x[greatest(len(x) - 5 + 1, 1):], 'stddev_pop') AS seq_last5_std, list_avg(x[greatest(len(x) - 10 + 1, 1):]) AS seq_last10_mean, list_aggregate(x[greatest(len(x) - 10 + 1, 1):], 'stddev_pop') AS seq_last10_std, list_avg(x[greatest(len(x) - 20 + 1, 1):]) AS seq_last20_mean, list_aggregate(x[greatest(len(x) - 20 + 1, 1):], 'stddev_pop') AS seq_last20_std
FROM d
