-- Last digit of |token| over all occurrences, all ten digits.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
o AS (SELECT unnest(list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL)) AS token FROM t),
c AS (SELECT CAST(abs(token) % 10 AS INTEGER) AS d, count(*) AS n FROM o GROUP BY d),
g AS (SELECT CAST(range AS INTEGER) AS last_digit FROM range(10))
SELECT g.last_digit, coalesce(c.n, 0)::BIGINT AS count,
       coalesce(c.n, 0)::DOUBLE / greatest(1, (SELECT count(*) FROM o)) AS ratio
FROM g LEFT JOIN c ON g.last_digit = c.d
