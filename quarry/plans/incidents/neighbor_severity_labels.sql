WITH t AS (
  SELECT i.id, i.location, i.fault_severity,
         row_number() OVER (PARTITION BY i.location ORDER BY s.line_no, i.id) AS pos
  FROM incidents i JOIN (SELECT id, min(line_no) AS line_no FROM incident_severity GROUP BY id) s ON s.id = i.id),
o AS (SELECT unnest([-10,-9,-8,-7,-6,-5,-4,-3,-2,-1,1,2,3,4,5,6,7,8,9,10]) AS "offset")
SELECT t.id, o."offset"::INT AS "offset",
       (CASE WHEN n.id IS NULL THEN -9999 WHEN n.fault_severity IS NULL THEN -1 ELSE n.fault_severity END)::INT AS label
FROM t CROSS JOIN o LEFT JOIN t n ON n.location = t.location AND n.pos = t.pos + o."offset"
