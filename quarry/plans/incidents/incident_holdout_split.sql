WITH l AS (
  SELECT id, ('0x' || substr(md5('7:' || id::VARCHAR), 1, 15))::BIGINT AS h
  FROM incidents WHERE fault_severity IS NOT NULL),
r AS (SELECT id, row_number() OVER (ORDER BY h, id) - 1 AS r, count(*) OVER () AS n FROM l)
SELECT id, CASE WHEN r < round(0.2 * n) THEN 'valid' ELSE 'train' END AS split FROM r
