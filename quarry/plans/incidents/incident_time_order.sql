WITH f AS (SELECT id, min(line_no) AS line_no FROM incident_severity GROUP BY id)
SELECT id, (row_number() OVER (ORDER BY line_no, id) - 1)::BIGINT AS position,
       ((row_number() OVER (ORDER BY line_no, id) - 1) / count(*) OVER ())::DOUBLE AS order_frac
FROM f
