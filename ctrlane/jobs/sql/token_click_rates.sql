-- Reach, click rate and smoothed lift of every history token.
WITH t AS (SELECT coalesce(first(clicked), 0) AS y, first(seq) AS seq FROM train_impressions GROUP BY ID),
p AS (SELECT avg(y) AS prior FROM t),
o AS (SELECT y, unnest(list_distinct(list_transform(string_split(coalesce(seq, ''), ','), lambda x:
        CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END))) AS token FROM t),
c AS (SELECT token, count(*) AS histories, sum(y)::BIGINT AS clicks FROM o WHERE token IS NOT NULL GROUP BY token)
SELECT token, histories, clicks, clicks / histories AS click_rate, (clicks + 50 * prior) / (histories + 50) AS smoothed_rate,
       (clicks + 50 * prior) / (histories + 50) / nullif(prior, 0) AS lift
FROM c, p
