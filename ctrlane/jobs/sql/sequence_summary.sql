-- Length statistics of parsed token lists over distinct IDs.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
l AS (SELECT len(list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL)) AS n FROM t)
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE n > 0)::BIGINT AS non_empty_rows,
       1 - (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS empty_ratio,
       min(n)::INTEGER AS len_min, max(n)::INTEGER AS len_max, avg(n) AS len_mean, stddev_pop(n) AS len_std
FROM l
