WITH s AS (SELECT id, median_relevance,
  list_distinct(coalesce(regexp_extract_all(lower(query), '[\p{L}\p{N}_]{2,}'), [])) AS q,
  list_distinct(coalesce(regexp_extract_all(lower(product_title), '[\p{L}\p{N}_]{2,}'), [])) AS t,
  list_distinct(coalesce(regexp_extract_all(lower(product_description), '[\p{L}\p{N}_]{2,}'), [])) AS d
  FROM search_pairs),
r AS (SELECT median_relevance AS a, least(4, 1 + len(list_filter(q, lambda w: list_contains(t, w)))) AS b
      FROM s WHERE median_relevance IS NOT NULL)
SELECT count(*)::BIGINT AS n_rows,
  CASE WHEN sum(a * a) + sum(b * b) - 2.0 * sum(a) * sum(b) / count(*) <> 0
       THEN 1 - sum((a - b) * (a - b)) / (sum(a * a) + sum(b * b) - 2.0 * sum(a) * sum(b) / count(*)) END::DOUBLE AS kappa
FROM r
