-- The 50 tokens with the most occurrences, ties by token.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
o AS (SELECT unnest(list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL)) AS token FROM t),
c AS (SELECT token, count(*)::BIGINT AS occurrences FROM o GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences
FROM c ORDER BY occurrences DESC, token LIMIT 50
