SELECT i.id,
       count(l.id)::BIGINT AS n_rows,
       count(DISTINCT l.log_feature)::BIGINT AS n_features,
       sum(l.volume)::BIGINT AS volume_sum,
       avg(l.volume)::DOUBLE AS volume_mean,
       min(l.volume)::INT AS volume_min,
       max(l.volume)::INT AS volume_max,
       (max(l.volume) - min(l.volume))::INT AS volume_range,
       stddev_samp(l.volume)::DOUBLE AS volume_std,
       median(l.volume)::DOUBLE AS volume_median
FROM incidents i LEFT JOIN incident_logs l ON l.id = i.id
GROUP BY i.id
