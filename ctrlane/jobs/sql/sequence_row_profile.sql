-- Per history: length, sum, mean, population std, range, monotonic flags, unique and duplicate ratios.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
a AS (SELECT ID, list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS a FROM t)
SELECT ID, len(a)::INTEGER AS length, coalesce(list_sum(a), 0)::BIGINT AS sum,
       CASE WHEN len(a) > 0 THEN list_avg(a) END AS mean,
       CASE WHEN len(a) > 0 THEN list_aggregate(a, 'stddev_pop') END AS std,
       list_min(a) AS min, list_max(a) AS max,
       CASE WHEN len(a) = 0 THEN false WHEN len(a) = 1 THEN true
            ELSE list_bool_and(list_transform(range(1, len(a)), lambda i: a[i] <= a[i + 1])) END AS is_increasing,
       CASE WHEN len(a) = 0 THEN false WHEN len(a) = 1 THEN true
            ELSE list_bool_and(list_transform(range(1, len(a)), lambda i: a[i] >= a[i + 1])) END AS is_decreasing,
       CASE WHEN len(a) > 0 THEN len(list_distinct(a))::DOUBLE / len(a) END AS unique_ratio,
       CASE WHEN len(a) > 0 THEN 1 - len(list_distinct(a))::DOUBLE / len(a) END AS dup_ratio
FROM a
