WITH p AS (
  SELECT DISTINCT e.event_type, e.id, i.fault_severity
  FROM incident_events e JOIN incidents i ON i.id = e.id WHERE i.fault_severity IS NOT NULL),
c AS (SELECT event_type, fault_severity, count(*) AS n FROM p GROUP BY 1, 2)
SELECT event_type, fault_severity, n::BIGINT AS n_incidents, (n / sum(n) OVER (PARTITION BY event_type))::DOUBLE AS share
FROM c
