WITH k AS (SELECT id, subset, sentiment,
  list_filter(regexp_extract_all(lower(replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>')), '[a-z]+'), lambda w: NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'but', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with'], w)) AS tokens
  FROM reviews),
tr AS (SELECT len(tokens) AS s, sentiment AS y FROM k WHERE subset = 'train' AND sentiment IN (0, 1)),
c AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM tr GROUP BY s),
u AS (SELECT a.s, a.pos, a.neg, coalesce((SELECT sum(b.neg) FROM c b WHERE b.s < a.s), 0) AS below FROM c a),
t AS (SELECT coalesce(sum(pos), 0) AS np, coalesce(sum(neg), 0) AS nn, sum(pos * (below + 0.5 * neg)) AS wins FROM u)
SELECT np::BIGINT AS n_pos, nn::BIGINT AS n_neg, CASE WHEN np > 0 AND nn > 0 THEN wins / (np * nn) END::DOUBLE AS auc FROM t
