-- Last 1400 tokens, out-of-range as 100, right-padded with 101; length at least 1.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
a AS (SELECT ID, list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS a FROM t),
k AS (SELECT ID, list_transform(CASE WHEN len(a) > 1400 THEN a[len(a) - 1399:] ELSE a END,
                                lambda v: CASE WHEN v >= 0 AND v < 100 THEN v ELSE 100 END)::INTEGER[] AS k FROM a)
SELECT ID, list_concat(k, list_transform(range(1400 - len(k)), lambda i: 101))::INTEGER[] AS tokens,
       greatest(len(k), 1)::INTEGER AS length
FROM k
