WITH s AS (
  SELECT id, line_no, TRY_CAST(regexp_extract(severity_type, '^severity_type (\d+)$', 1) AS INT) AS type_no
  FROM incident_severity),
p AS (SELECT *, lag(type_no, 1, 8) OVER (ORDER BY line_no, id) AS prev FROM s)
SELECT id, line_no, type_no, (type_no = prev)::INT AS same_as_prev,
       sum((type_no <> prev)::INT) OVER (ORDER BY line_no, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS switches
FROM p
