WITH t AS (
  SELECT i.id, i.location, i.fault_severity,
         row_number() OVER (PARTITION BY i.location ORDER BY s.line_no, i.id) AS pos
  FROM incidents i JOIN (SELECT id, min(line_no) AS line_no FROM incident_severity GROUP BY id) s ON s.id = i.id),
g AS (SELECT * FROM (SELECT unnest(['prev', 'next']) AS direction) CROSS JOIN (SELECT unnest(range(3, 11)) AS k)),
w AS (
  SELECT t.id, g.direction, g.k, count(n.fault_severity) AS n_known, coalesce(sum(n.fault_severity), 0) AS label_sum
  FROM t CROSS JOIN g
  LEFT JOIN t n ON n.location = t.location AND (
       (g.direction = 'prev' AND n.pos BETWEEN t.pos - g.k AND t.pos - 1) OR
       (g.direction = 'next' AND n.pos BETWEEN t.pos + 1 AND t.pos + g.k))
  GROUP BY 1, 2, 3)
SELECT id, direction, k::INT AS k, n_known::INT AS n_known, label_sum::INT AS label_sum,
       (CASE WHEN n_known = 0 THEN -9999 ELSE label_sum / n_known END)::DOUBLE AS label_mean
FROM w
