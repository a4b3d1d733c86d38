SELECT id, least(volume, 50)::INT AS bin, count(*)::BIGINT AS n_rows
FROM incident_logs WHERE volume IS NOT NULL
GROUP BY 1, 2
