-- Share of each of the 50 most frequent tokens (rank order) among each history's tokens.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
a AS (SELECT ID, list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS a FROM t),
o AS (SELECT unnest(a) AS token FROM a),
v AS (SELECT list(token ORDER BY occ DESC, token) AS vocab
      FROM (SELECT token, count(*) AS occ FROM o GROUP BY token ORDER BY occ DESC, token LIMIT 50))
SELECT ID, list_transform(vocab, lambda u: CASE WHEN len(a) > 0 THEN len(list_filter(a, lambda x: x = u))::DOUBLE / len(a) ELSE 0.0 END) AS ratios
FROM a, v
