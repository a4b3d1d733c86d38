WITH l AS (
  SELECT id, fault_severity, ('0x' || substr(md5('7:' || id::VARCHAR), 1, 15))::BIGINT AS h
  FROM incidents WHERE fault_severity IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY h, id) - 1 AS r, count(*) OVER () AS n FROM l),
s AS (SELECT *, CASE WHEN r < round(0.2 * n) THEN 'valid' ELSE 'train' END AS split FROM r),
sh AS (SELECT fault_severity, count(*) / sum(count(*)) OVER () AS share FROM s WHERE split = 'train' GROUP BY 1),
v AS (SELECT -ln(greatest(coalesce(sh.share, 0), 1e-15)) AS loss FROM s LEFT JOIN sh USING (fault_severity) WHERE split = 'valid')
SELECT count(*)::BIGINT AS n_valid, avg(loss)::DOUBLE AS log_loss, count(*) FILTER (WHERE loss >= 2.5)::BIGINT AS n_high_loss FROM v
