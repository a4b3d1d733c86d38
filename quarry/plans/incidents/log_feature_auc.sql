WITH lab AS (SELECT id, (fault_severity > 0)::INT AS y FROM incidents WHERE fault_severity IS NOT NULL),
feats AS (SELECT DISTINCT l.log_feature FROM incident_logs l JOIN lab ON lab.id = l.id),
sc AS (SELECT log_feature, id, coalesce(sum(volume), 0) AS s FROM incident_logs GROUP BY 1, 2),
full_scores AS (
  SELECT f.log_feature, lab.id, lab.y, coalesce(sc.s, 0) AS s, sc.id IS NOT NULL AS present
  FROM feats f CROSS JOIN lab LEFT JOIN sc ON sc.log_feature = f.log_feature AND sc.id = lab.id),
a AS (
  SELECT p.log_feature,
         sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) /
           (count(DISTINCT p.id) * count(DISTINCT n.id)) AS auc
  FROM full_scores p JOIN full_scores n ON n.log_feature = p.log_feature AND p.y = 1 AND n.y = 0
  GROUP BY 1),
np AS (SELECT log_feature, count(*) FILTER (WHERE present) AS n_present FROM full_scores GROUP BY 1)
SELECT a.log_feature, np.n_present::BIGINT AS n_present, a.auc::DOUBLE AS auc,
       greatest(a.auc, 1 - a.auc)::DOUBLE AS flipped_auc,
       row_number() OVER (ORDER BY greatest(a.auc, 1 - a.auc) DESC,
                          TRY_CAST(regexp_extract(a.log_feature, '^feature (\d+)$', 1) AS INT), a.log_feature)::INT AS rank
FROM a JOIN np USING (log_feature)
