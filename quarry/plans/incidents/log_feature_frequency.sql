SELECT log_feature, TRY_CAST(regexp_extract(log_feature, '^feature (\d+)$', 1) AS INT) AS feature_no,
       count(*)::BIGINT AS n_rows, count(DISTINCT id)::BIGINT AS n_incidents, count(*) > 20 AS frequent
FROM incident_logs GROUP BY log_feature
