WITH c AS (SELECT id, replace(replace(replace(replace(regexp_replace(review, '<[^>]*>', ' ', 'g'), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>') AS t FROM reviews),
p AS (SELECT id, list_filter(list_transform(regexp_split_to_array(t, '[.!?]+'), lambda x: regexp_extract_all(lower(x), '[a-z]+')),
                             lambda x: len(x) > 0) AS sents FROM c),
u AS (SELECT id, unnest(sents) AS tokens, unnest(range(len(sents))) AS sentence_no FROM p)
SELECT id, sentence_no::INT AS sentence_no, tokens FROM u
