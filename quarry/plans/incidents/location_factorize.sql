WITH t AS (
  SELECT i.id, i.location, s.line_no
  FROM incidents i JOIN (SELECT id, min(line_no) AS line_no FROM incident_severity GROUP BY id) s ON s.id = i.id),
f AS (SELECT location, min((line_no, id)) AS first, max((line_no, id)) AS last FROM t GROUP BY location)
SELECT location, (row_number() OVER (ORDER BY first) - 1)::INT AS code,
       (row_number() OVER (ORDER BY last DESC) - 1)::INT AS code_rev
FROM f
