WITH known AS (SELECT DISTINCT id FROM incidents),
t AS (
  SELECT 'incidents' AS table_name, count(*) AS rows,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(location, 'location [0-9]+') AND TRY_CAST(substr(location, 10) AS DECIMAL(38,0)) > 0, false)) AS bad_code,
         NULL AS orphan, NULL AS null_value, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS repeated_row
  FROM incidents
  UNION ALL
  SELECT 'incident_severity', count(*),
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(severity_type, 'severity_type [0-9]+') AND TRY_CAST(substr(severity_type, 15) AS DECIMAL(38,0)) > 0, false)),
         count(*) FILTER (WHERE id NOT IN (SELECT id FROM known)), NULL,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_severity))
  FROM incident_severity
  UNION ALL
  SELECT 'incident_events', count(*),
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(event_type, 'event_type [0-9]+') AND TRY_CAST(substr(event_type, 12) AS DECIMAL(38,0)) > 0, false)),
         count(*) FILTER (WHERE id NOT IN (SELECT id FROM known)), NULL,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_events))
  FROM incident_events
  UNION ALL
  SELECT 'incident_resources', count(*),
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(resource_type, 'resource_type [0-9]+') AND TRY_CAST(substr(resource_type, 15) AS DECIMAL(38,0)) > 0, false)),
         count(*) FILTER (WHERE id NOT IN (SELECT id FROM known)), NULL,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_resources))
  FROM incident_resources
  UNION ALL
  SELECT 'incident_logs', count(*),
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(log_feature, 'feature [0-9]+') AND TRY_CAST(substr(log_feature, 9) AS DECIMAL(38,0)) > 0, false)),
         count(*) FILTER (WHERE id NOT IN (SELECT id FROM known)),
         count(*) FILTER (WHERE volume IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_logs))
  FROM incident_logs)
SELECT table_name, rule, rows::BIGINT AS rows, violations::BIGINT AS violations
FROM t UNPIVOT (violations FOR rule IN (bad_code, orphan, null_value, repeated_row))
