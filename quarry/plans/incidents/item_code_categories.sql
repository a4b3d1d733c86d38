WITH l AS (
  SELECT id, min(f) AS lmin, median(f) AS lmed, max(f) AS lmax
  FROM (SELECT id, TRY_CAST(regexp_extract(log_feature, '^feature (\d+)$', 1) AS INT) AS f FROM incident_logs)
  GROUP BY id),
e AS (
  SELECT id, min(n) AS emin, max(n) AS emax
  FROM (SELECT id, TRY_CAST(regexp_extract(event_type, '^event_type (\d+)$', 1) AS INT) AS n FROM incident_events)
  GROUP BY id)
SELECT i.id,
       floor(l.lmin / 5)::INT AS min_log_cat, floor(l.lmed / 5)::INT AS median_log_cat,
       floor(l.lmax / 5)::INT AS max_log_cat, floor(e.emin / 3)::INT AS min_event_cat,
       floor(e.emax / 3)::INT AS max_event_cat
FROM incidents i LEFT JOIN l ON l.id = i.id LEFT JOIN e ON e.id = i.id
