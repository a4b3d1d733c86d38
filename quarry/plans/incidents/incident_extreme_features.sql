WITH logs AS (
    SELECT id, TRY_CAST(regexp_extract(log_feature, '^feature (\d+)$', 1) AS INT) AS no, volume FROM incident_logs
), frequency AS (
    SELECT no, count(*) AS n FROM logs WHERE no IS NOT NULL GROUP BY no
), cells AS (
    SELECT id, no, n, min(volume) AS v FROM logs JOIN frequency USING (no) GROUP BY id, no, n
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY no) AS low, row_number() OVER (PARTITION BY id ORDER BY no DESC) AS high,
        row_number() OVER (PARTITION BY id ORDER BY n, no) AS rare, row_number() OVER (PARTITION BY id ORDER BY n DESC, no) AS common
    FROM cells
)
SELECT i.id, max(v) FILTER (low = 1) AS min_volume, max(v) FILTER (high = 1) AS max_volume,
    max(no) FILTER (rare = 1) AS rarest_feature, max(v) FILTER (rare = 1) AS rarest_volume,
    max(no) FILTER (common = 1) AS commonest_feature, max(v) FILTER (common = 1) AS commonest_volume
FROM incidents i LEFT JOIN ranked r ON r.id = i.id
GROUP BY i.id
