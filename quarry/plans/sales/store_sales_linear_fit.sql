WITH d AS (SELECT DISTINCT * FROM store_days), o AS (SELECT * FROM d WHERE open = 1 AND sales IS NOT NULL),
p AS (SELECT store, customers::DOUBLE AS x, sales::DOUBLE AS y FROM o WHERE customers IS NOT NULL),
a AS (SELECT store, count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my
      FROM p GROUP BY store)
SELECT store, n::BIGINT AS n,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a
