WITH events AS (
  SELECT e.id, event_type AS item, count(*) OVER (PARTITION BY event_type) > 20 AS frequent
  FROM incident_events e WHERE event_type IS NOT NULL
), logs AS (
  SELECT l.id, log_feature AS item, coalesce(volume, 0) AS volume, count(*) OVER (PARTITION BY log_feature) > 20 AS frequent,
    try_cast(regexp_extract(log_feature, '^feature (\d+)$', 1) AS int) AS n
  FROM incident_logs l WHERE log_feature IS NOT NULL
), places AS (
  SELECT id, try_cast(regexp_extract(location, '^location (\d+)$', 1) AS int) AS n FROM incidents
), blocks AS (
  SELECT id, 'event' AS block, item, 1 AS value FROM events WHERE frequent GROUP BY ALL
  UNION ALL SELECT DISTINCT id, 'rare_event', 'rare', 1 FROM events WHERE NOT frequent
  UNION ALL SELECT id, 'log', item, sum(volume) FROM logs WHERE frequent GROUP BY id, item
  UNION ALL SELECT DISTINCT id, 'rare_log', 'rare', 1 FROM logs WHERE NOT frequent
  UNION ALL SELECT id, 'log_bucket', (n // 5)::text, sum(volume) FROM logs WHERE n IS NOT NULL GROUP BY id, n // 5
  UNION ALL SELECT DISTINCT id, 'location_bucket', (n // 4)::text, 1 FROM places WHERE n IS NOT NULL
  UNION ALL SELECT DISTINCT id, 'location_bucket_shifted', ((n + 2) // 4)::text, 1 FROM places WHERE n IS NOT NULL
)
SELECT id, block, item, value::bigint AS value FROM blocks WHERE id IN (SELECT id FROM incidents)
