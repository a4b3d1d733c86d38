WITH hours AS (
  SELECT avg(ref) AS ref_mean, max(expected) AS expected FROM (SELECT DISTINCT * FROM rain_readings) GROUP BY id
)
SELECT count(*) AS n_hours, avg(abs(coalesce(pow(pow(10, ref_mean / 10) / 200, 0.625), 0) - expected)) AS mae
FROM hours WHERE expected < 70
