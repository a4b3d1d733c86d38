WITH inc AS (SELECT id, TRY_CAST(regexp_extract(location, '^location (\d+)$', 1) AS INT) AS location_id FROM incidents),
lg AS (SELECT l.*, inc.location_id FROM incident_logs l JOIN inc ON inc.id = l.id),
li AS (SELECT location_id, count(*) AS loc_incidents FROM inc GROUP BY 1),
ll AS (SELECT location_id, count(*) AS loc_log_rows, sum(volume) AS loc_volume_sum, median(volume) AS loc_volume_median,
              count(DISTINCT log_feature) AS loc_features FROM lg GROUP BY 1),
fs AS (SELECT log_feature, count(DISTINCT location_id) AS feature_locations FROM lg GROUP BY 1),
fm AS (SELECT d.id, avg(fs.feature_locations) AS feat_loc_mean
       FROM (SELECT DISTINCT id, log_feature FROM lg) d JOIN fs USING (log_feature) GROUP BY d.id)
SELECT inc.id, inc.location_id, li.loc_incidents::BIGINT AS loc_incidents,
       coalesce(ll.loc_log_rows, 0)::BIGINT AS loc_log_rows, ll.loc_volume_sum::BIGINT AS loc_volume_sum,
       ll.loc_volume_median::DOUBLE AS loc_volume_median, coalesce(ll.loc_features, 0)::BIGINT AS loc_features,
       fm.feat_loc_mean::DOUBLE AS feat_loc_mean
FROM inc LEFT JOIN li ON li.location_id IS NOT DISTINCT FROM inc.location_id
LEFT JOIN ll ON ll.location_id IS NOT DISTINCT FROM inc.location_id LEFT JOIN fm ON fm.id = inc.id
