WITH s AS (SELECT id, median_relevance,
  list_distinct(coalesce(regexp_extract_all(lower(query), '[\p{L}\p{N}_]{2,}'), [])) AS q,
  list_distinct(coalesce(regexp_extract_all(lower(product_title), '[\p{L}\p{N}_]{2,}'), [])) AS t,
  list_distinct(coalesce(regexp_extract_all(lower(product_description), '[\p{L}\p{N}_]{2,}'), [])) AS d
  FROM search_pairs),
r AS (SELECT median_relevance AS a, least(4, 1 + len(list_filter(q, lambda w: list_contains(t, w)))) AS b
      FROM s WHERE median_relevance IS NOT NULL),
lim AS (SELECT least(min(a), min(b)) AS lo, greatest(max(a), max(b)) AS hi FROM r),
g AS (SELECT x.range AS actual, y.range AS predicted FROM lim, range(lim.lo, lim.hi + 1) x, range(lim.lo, lim.hi + 1) y)
SELECT g.actual::INT AS actual, g.predicted::INT AS predicted,
       (SELECT count(*) FROM r WHERE r.a = g.actual AND r.b = g.predicted)::BIGINT AS count
FROM g
