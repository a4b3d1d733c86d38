WITH s AS (SELECT store, coalesce(competition_distance, 0)::DOUBLE AS a,
                  coalesce(promo2_since_year, 0)::DOUBLE AS b FROM stores),
st AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, min(a) AS la, max(a) AS ha,
              avg(b) AS mb, stddev_pop(b) AS sb, min(b) AS lb, max(b) AS hb FROM s)
SELECT store,
       CASE WHEN sa > 0 THEN (a - ma) / sa ELSE 0 END AS distance_z,
       CASE WHEN ha > la THEN (a - la) / (ha - la) ELSE 0 END AS distance_m,
       CASE WHEN sb > 0 THEN (b - mb) / sb ELSE 0 END AS promo2_year_z,
       CASE WHEN hb > lb THEN (b - lb) / (hb - lb) ELSE 0 END AS promo2_year_m
FROM s, st
