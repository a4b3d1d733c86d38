WITH k AS (SELECT id, subset, sentiment,
  list_filter(regexp_extract_all(lower(replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>')), '[a-z]+'), lambda w: NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'but', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with'], w)) AS tokens
  FROM reviews),
tot AS (SELECT term, count(*) AS c FROM (SELECT unnest(tokens) AS term FROM k) GROUP BY term),
ids AS (SELECT term, row_number() OVER (ORDER BY c DESC, term) + 1 AS wid FROM tot),
kept AS (SELECT * FROM k WHERE len(tokens) > 0 AND len(tokens) < 500),
p AS (SELECT id, unnest(tokens) AS term, unnest(generate_series(1, len(tokens))) AS p FROM kept),
s AS (SELECT p.id, list((CASE WHEN ids.wid >= 100000 THEN 1 ELSE ids.wid END)::INT ORDER BY p.p) AS seq
      FROM p JOIN ids USING (term) GROUP BY p.id),
q AS (SELECT id, seq, unnest(range(len(seq))) AS position FROM s)
SELECT id, position::INT AS position,
       list_transform(range(position - 3, position + 4), lambda j: CASE WHEN j < 0 OR j >= len(seq) THEN -1 ELSE seq[j + 1] END)::INT[] AS window
FROM q
