WITH l AS (
  SELECT id, fault_severity, ('0x' || substr(md5('42:' || id::VARCHAR), 1, 15))::BIGINT AS h
  FROM incidents WHERE fault_severity IS NOT NULL)
SELECT id, fault_severity, ((row_number() OVER (PARTITION BY fault_severity ORDER BY h, id) - 1) % 5)::INT AS fold
FROM l
