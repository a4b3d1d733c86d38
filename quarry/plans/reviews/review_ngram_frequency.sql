WITH k AS (SELECT id, subset, sentiment,
  list_filter(regexp_extract_all(lower(replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>')), '[a-z]+'), lambda w: NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'but', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with'], w)) AS tokens
  FROM reviews),
nn AS (SELECT * FROM (VALUES (1), (2), (3)) v(n)),
pos AS (SELECT id, tokens, n, unnest(generate_series(1, len(tokens) - n + 1)) AS i FROM k, nn WHERE len(tokens) >= n),
g AS (SELECT id, n, array_to_string(tokens[i:i + n - 1], ' ') AS term FROM pos)
SELECT term, min(n)::INT AS n, count(DISTINCT id)::BIGINT AS df, count(*)::BIGINT AS cf
FROM g GROUP BY term HAVING count(DISTINCT id) >= 3
