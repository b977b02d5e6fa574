-- Per position 1..20: reach, mean, population std, mode (ties smallest) and distinct tokens.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
a AS (SELECT list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS a FROM t),
p AS (SELECT CAST(i AS INTEGER) AS pos, a[i] AS token FROM a, range(1, 21) r(i) WHERE len(a) >= i),
m AS (SELECT pos, count(*)::BIGINT AS n, avg(token) AS mean, stddev_pop(token) AS std, count(DISTINCT token)::BIGINT AS "distinct" FROM p GROUP BY pos),
c AS (SELECT pos, token, count(*) AS k FROM p GROUP BY pos, token),
md AS (SELECT pos, token AS mode FROM c QUALIFY row_number() OVER (PARTITION BY pos ORDER BY k DESC, token) = 1),
g AS (SELECT CAST(range AS INTEGER) AS pos FROM range(1, 21))
SELECT g.pos, coalesce(m.n, 0)::BIGINT AS n, m.mean, m.std, md.mode::BIGINT AS mode, coalesce(m."distinct", 0)::BIGINT AS "distinct"
FROM g LEFT JOIN m ON g.pos = m.pos LEFT JOIN md ON g.pos = md.pos
