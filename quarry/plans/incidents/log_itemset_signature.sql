WITH s AS (
  SELECT id, list_sort(list_distinct(list(TRY_CAST(regexp_extract(log_feature, '^feature (\d+)$', 1) AS INT)))) AS items
  FROM incident_logs GROUP BY id),
m AS (
  SELECT id, items,
         CASE WHEN len(items) > 0 THEN (items[(len(items) + 1) // 2] + items[len(items) // 2 + 1]) / 2.0 END AS med,
         items[1] AS mn
  FROM s),
g AS (
  SELECT m.items, any_value(med) AS med, any_value(mn) AS mn, count(*) AS sig_incidents,
         count(DISTINCT i.location) AS sig_locations
  FROM m LEFT JOIN incidents i ON i.id = m.id GROUP BY m.items),
n AS (SELECT *, row_number() OVER (ORDER BY med, mn, items) - 1 AS sig_id FROM g)
SELECT m.id, n.sig_id::BIGINT AS sig_id, n.sig_incidents::BIGINT AS sig_incidents,
       n.sig_locations::BIGINT AS sig_locations, (n.sig_locations / n.sig_incidents)::DOUBLE AS sig_ratio
FROM m JOIN n ON n.items = m.items
