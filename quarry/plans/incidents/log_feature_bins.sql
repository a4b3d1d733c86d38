WITH c AS (
  SELECT log_feature, TRY_CAST(regexp_extract(log_feature, '^feature (\d+)$', 1) AS INT) AS x, count(*) AS n_rows
  FROM incident_logs GROUP BY log_feature)
SELECT log_feature, x AS feature_no,
       len(list_filter(range(-10, 401, 10), lambda e: e < x))::INT AS bin,
       len(list_filter(range(-5, 406, 10), lambda e: e < x))::INT AS bin_shift,
       n_rows::BIGINT AS n_rows
FROM c
