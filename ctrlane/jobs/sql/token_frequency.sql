-- Top 100 tokens by occurrences with their share of the top-100 total.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
o AS (SELECT unnest(list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL)) AS token FROM t),
c AS (SELECT token, count(*)::BIGINT AS count FROM o GROUP BY token ORDER BY count DESC, token LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY count DESC, token) AS INTEGER) AS rank, token, count,
       count::DOUBLE / sum(count) OVER () AS freq FROM c
