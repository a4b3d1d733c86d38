WITH k AS (SELECT id, subset, sentiment,
  list_filter(regexp_extract_all(lower(replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>')), '[a-z]+'), lambda w: NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'but', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with'], w)) AS tokens
  FROM reviews),
t AS (SELECT id, unnest(tokens) AS term FROM k),
c AS (SELECT id, term, count(*) AS c FROM t GROUP BY id, term),
v AS (SELECT term FROM c GROUP BY term ORDER BY sum(c) DESC, term LIMIT 200)
SELECT id, term, c::INT AS count FROM c JOIN v USING (term)
