WITH k AS (SELECT id, subset, sentiment,
  list_filter(regexp_extract_all(lower(replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>')), '[a-z]+'), lambda w: NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'but', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with'], w)) AS tokens
  FROM reviews),
tr AS (SELECT * FROM k WHERE subset = 'train'),
sh AS (SELECT count(*) FILTER (WHERE sentiment = 1)::DOUBLE / count(*) AS s1 FROM tr),
o AS (SELECT term, count(*) FILTER (WHERE sentiment = 0)::DOUBLE AS o0, count(*) FILTER (WHERE sentiment = 1)::DOUBLE AS o1
      FROM (SELECT sentiment, unnest(tokens) AS term FROM tr) GROUP BY term),
e AS (SELECT term, o0, o1, (o0 + o1) * (1.0 - s1) AS e0, (o0 + o1) * s1 AS e1 FROM o, sh),
c AS (SELECT term, coalesce(CASE WHEN e0 <> 0 THEN (o0 - e0) * (o0 - e0) / e0 END, 0)
                 + coalesce(CASE WHEN e1 <> 0 THEN (o1 - e1) * (o1 - e1) / e1 END, 0) AS chi2 FROM e)
SELECT term, chi2::DOUBLE AS chi2, rank::INT AS rank FROM (
  SELECT term, chi2, row_number() OVER (ORDER BY chi2 DESC, term) AS rank FROM c) WHERE rank <= 1000
