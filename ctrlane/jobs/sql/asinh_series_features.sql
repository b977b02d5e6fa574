-- Last 256 finite history values through asinh, clipped to ±30: length, mean, population std.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
x AS (SELECT ID, list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda s: TRY_CAST(trim(s) AS DOUBLE)),
                             lambda v: v IS NOT NULL AND isfinite(v)) AS x FROM t),
k AS (SELECT ID, list_transform(CASE WHEN len(x) > 256 THEN x[len(x) - 255:] ELSE x END,
                                lambda v: least(greatest(asinh(v), -30), 30)) AS k FROM x)
SELECT ID, len(k)::INTEGER AS asinh_len,
       CASE WHEN len(k) > 0 THEN list_avg(k) ELSE 0.0 END AS asinh_mean,
       CASE WHEN len(k) > 0 THEN list_aggregate(k, 'stddev_pop') ELSE 0.0 END AS asinh_std
FROM k
