WITH cells AS (
  SELECT log_feature, id, coalesce(sum(volume), 0) AS s FROM incident_logs GROUP BY 1, 2),
nid AS (SELECT count(DISTINCT id) AS n FROM incident_logs),
per AS (
  SELECT log_feature, TRY_CAST(regexp_extract(log_feature, '^feature (\d+)$', 1) AS INT) AS fno,
         count(*) FILTER (WHERE s <> 0) AS nonzero,
         min(s) FILTER (WHERE s <> 0) AS lo, max(s) FILTER (WHERE s <> 0) AS hi
  FROM cells GROUP BY 1),
base AS (
  SELECT per.*, CASE WHEN nonzero <= 20 THEN 'sparse'
                     WHEN nonzero = (SELECT n FROM nid) AND lo = hi THEN 'constant' END AS b
  FROM per),
elig AS (SELECT * FROM base WHERE b IS NULL),
nzc AS (SELECT * FROM cells WHERE s <> 0),
pairs AS (
  SELECT a.log_feature AS f, c.log_feature AS g, c.fno AS gno
  FROM elig a JOIN elig c ON c.fno < a.fno AND c.nonzero = a.nonzero
  WHERE NOT EXISTS (
    SELECT 1 FROM nzc x WHERE x.log_feature = a.log_feature
      AND NOT EXISTS (SELECT 1 FROM nzc y WHERE y.log_feature = c.log_feature AND y.id = x.id AND y.s = x.s))),
dup AS (SELECT f, arg_min(g, gno) AS duplicate_of FROM pairs GROUP BY f)
SELECT base.log_feature, base.nonzero::BIGINT AS nonzero,
       coalesce(base.b, CASE WHEN dup.duplicate_of IS NOT NULL THEN 'duplicate' ELSE 'keep' END) AS decision,
       dup.duplicate_of
FROM base LEFT JOIN dup ON dup.f = base.log_feature
