-- Per history: length, distinct tokens, top tokens (ties to first appearance) and shares, last token,
-- longest run, entropy of token shares and recency-decayed distinct count; all 0 when empty.
WITH t AS (SELECT ID, any_value(seq) AS seq FROM train_impressions GROUP BY ID),
a AS (SELECT ID, list_filter(list_transform(string_split(coalesce(seq, ''), ','), lambda x: CASE WHEN regexp_matches(x, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS a FROM t),
s AS (SELECT ID, a, len(a) AS n,
             list_sort(list_transform(list_distinct(a), lambda u: {'neg': -len(list_filter(a, lambda x: x = u)),
                                                             'first': list_position(a, u), 'tok': u,
                                                             'cnt': len(list_filter(a, lambda x: x = u)),
                                                             'last': len(a) + 1 - list_position(list_reverse(a), u)})) AS c,
             list_filter(range(1, len(a) + 1), lambda i: i = 1 OR a[i] <> a[i - 1]) AS starts
      FROM a)
SELECT ID, n::INTEGER AS seq_len, len(c)::INTEGER AS uniq_cnt,
       CASE WHEN n > 0 THEN len(c)::DOUBLE / n ELSE 0.0 END AS uniq_ratio,
       CASE WHEN n > 0 THEN c[1].tok ELSE 0 END::BIGINT AS top1_id,
       CASE WHEN n > 0 THEN c[1].cnt::DOUBLE / n ELSE 0.0 END AS top1_share,
       CASE WHEN len(c) > 1 THEN c[2].cnt::DOUBLE / n ELSE 0.0 END AS top2_share,
       CASE WHEN n > 0 THEN a[n] ELSE 0 END::BIGINT AS last_id,
       CASE WHEN n > 0 THEN list_max(list_transform(range(1, len(starts) + 1),
            lambda j: CASE WHEN j < len(starts) THEN starts[j + 1] ELSE n + 1 END - starts[j])) ELSE 0 END::INTEGER AS rep_run_max,
       CASE WHEN n > 0 THEN -list_sum(list_transform(c, lambda e: (e.cnt / n) * ln(e.cnt / n + 1e-12))) ELSE 0.0 END AS entropy,
       CASE WHEN n > 0 THEN list_sum(list_transform(c, lambda e: pow(2.0, -(n - e.last) / 10.0))) ELSE 0.0 END AS decayed_unique
FROM s
