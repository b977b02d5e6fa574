-- Parsed token lists counted by length.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
l AS (SELECT len(list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL))::INTEGER AS seq_len FROM t)
SELECT seq_len, count(*)::BIGINT AS count, count(*)::DOUBLE / (SELECT count(*) FROM l) AS ratio FROM l GROUP BY seq_len
