WITH hours AS (
  SELECT id, min(ref) AS ref_min, avg(ref) AS ref_mean, max(ref) AS ref_max, max(expected) AS expected
  FROM (SELECT DISTINCT * FROM rain_readings) GROUP BY id
), rated AS (
  SELECT *, coalesce(pow(pow(10, ref_mean / 10) / 200, 0.625), 0) AS rate FROM hours
)
SELECT id, ref_min, ref_mean, ref_max, rate, expected, CASE WHEN expected < 70 THEN abs(rate - expected) END AS abs_error
FROM rated
