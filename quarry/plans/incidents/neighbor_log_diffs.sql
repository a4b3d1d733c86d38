WITH t AS (
  SELECT i.id, i.location,
         row_number() OVER (PARTITION BY i.location ORDER BY s.line_no, i.id) AS pos,
         coalesce(l.n_logs, 0) AS n_logs, coalesce(l.vol, 0) AS vol
  FROM incidents i JOIN (SELECT id, min(line_no) AS line_no FROM incident_severity GROUP BY id) s ON s.id = i.id
  LEFT JOIN (SELECT id, count(*) AS n_logs, sum(volume) AS vol FROM incident_logs GROUP BY id) l ON l.id = i.id)
SELECT t.id, t.n_logs::BIGINT AS n_logs, t.vol::BIGINT AS vol,
       coalesce(t.n_logs - p.n_logs, -9999)::BIGINT AS diff_prev_n_logs,
       coalesce(t.n_logs - n.n_logs, -9999)::BIGINT AS diff_next_n_logs,
       coalesce(t.vol - p.vol, -9999)::BIGINT AS diff_prev_vol,
       coalesce(t.vol - n.vol, -9999)::BIGINT AS diff_next_vol
FROM t LEFT JOIN t p ON p.location = t.location AND p.pos = t.pos - 1
       LEFT JOIN t n ON n.location = t.location AND n.pos = t.pos + 1
