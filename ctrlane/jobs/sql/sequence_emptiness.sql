-- Null, blank and parsed-to-nothing histories over distinct IDs.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID)
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE seq IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE seq IS NOT NULL AND regexp_matches(seq, '^\s*$'))::BIGINT AS blank_count,
       count(*) FILTER (WHERE seq IS NOT NULL AND NOT regexp_matches(seq, '^\s*$') AND len(list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL)) = 0)::BIGINT AS parsed_empty
FROM t
