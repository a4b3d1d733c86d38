WITH s AS (SELECT id, median_relevance,
  list_distinct(coalesce(regexp_extract_all(lower(query), '[\p{L}\p{N}_]{2,}'), [])) AS q,
  list_distinct(coalesce(regexp_extract_all(lower(product_title), '[\p{L}\p{N}_]{2,}'), [])) AS t,
  list_distinct(coalesce(regexp_extract_all(lower(product_description), '[\p{L}\p{N}_]{2,}'), [])) AS d
  FROM search_pairs)
SELECT id,
  CASE WHEN len(t) > 0 THEN len(list_filter(t, lambda w: list_contains(q, w)))::DOUBLE / len(t) ELSE 0 END AS title_overlap,
  CASE WHEN len(d) > 0 THEN len(list_filter(d, lambda w: list_contains(q, w)))::DOUBLE / len(d) ELSE 0 END AS desc_overlap
FROM s
