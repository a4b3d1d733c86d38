WITH t AS (
  SELECT i.location, l.log_feature, coalesce(sum(l.volume), 0) AS volume
  FROM incident_logs l JOIN incidents i ON i.id = l.id GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY volume DESC,
         TRY_CAST(regexp_extract(log_feature, '^feature (\d+)$', 1) AS INT), log_feature) AS rank
  FROM t)
SELECT location, rank::INT AS rank, log_feature, volume::BIGINT AS volume FROM r WHERE rank <= 3
