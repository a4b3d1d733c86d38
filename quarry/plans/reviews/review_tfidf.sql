WITH k AS (SELECT id, subset, sentiment,
  list_filter(regexp_extract_all(lower(replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>')), '[a-z]+'), lambda w: NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'but', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with'], w)) AS tokens
  FROM reviews),
nn AS (SELECT * FROM (VALUES (1), (2), (3)) v(n)),
pos AS (SELECT id, tokens, n, unnest(generate_series(1, len(tokens) - n + 1)) AS i FROM k, nn WHERE len(tokens) >= n),
g AS (SELECT id, n, array_to_string(tokens[i:i + n - 1], ' ') AS term FROM pos),
tf AS (SELECT id, term, count(*) AS tf FROM g WHERE n <= 2 GROUP BY id, term),
nd AS (SELECT count(*) AS nd FROM reviews),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term HAVING count(*) >= 3),
raw AS (SELECT tf.id, tf.term, (1 + ln(tf.tf)) * (1 + ln((1 + nd.nd) / (1 + df.df))) AS raw FROM tf JOIN df USING (term), nd),
w AS (SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM raw)
SELECT id, term, weight::DOUBLE AS weight FROM w
