WITH k AS (SELECT id, subset, sentiment,
  list_filter(regexp_extract_all(lower(replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>')), '[a-z]+'), lambda w: NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'but', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with'], w)) AS tokens
  FROM reviews)
SELECT id, subset, tokens, len(tokens)::INT AS n_tokens FROM k
