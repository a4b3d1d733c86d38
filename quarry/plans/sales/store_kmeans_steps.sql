WITH d AS (SELECT DISTINCT * FROM store_days), o AS (SELECT * FROM d WHERE open = 1 AND sales IS NOT NULL),
pts AS (SELECT store, avg(sales) / 1000.0 AS x, avg(customers) / 100.0 AS y FROM o GROUP BY store),
c0 AS (SELECT * FROM (VALUES (0, 5.0::DOUBLE, 0.5::DOUBLE), (1, 7.0, 0.7), (2, 9.0, 0.9)) v(id, x, y)),
a1 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c0 c GROUP BY p.store, p.x, p.y),
c1 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c0 c LEFT JOIN a1 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a2 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c1 c GROUP BY p.store, p.x, p.y),
c2 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c1 c LEFT JOIN a2 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a3 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c2 c GROUP BY p.store, p.x, p.y),
c3 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c2 c LEFT JOIN a3 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a4 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c3 c GROUP BY p.store, p.x, p.y),
c4 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c3 c LEFT JOIN a4 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a5 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c4 c GROUP BY p.store, p.x, p.y),
c5 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c4 c LEFT JOIN a5 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a6 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c5 c GROUP BY p.store, p.x, p.y),
c6 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c5 c LEFT JOIN a6 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a7 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c6 c GROUP BY p.store, p.x, p.y),
c7 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c6 c LEFT JOIN a7 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a8 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c7 c GROUP BY p.store, p.x, p.y),
c8 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c7 c LEFT JOIN a8 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a9 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c8 c GROUP BY p.store, p.x, p.y),
c9 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c8 c LEFT JOIN a9 a ON a.id = c.id GROUP BY c.id, c.x, c.y),
a10 AS (SELECT p.store, p.x, p.y, arg_min(c.id, [round(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2), 3), c.id]) AS id
        FROM pts p, c9 c GROUP BY p.store, p.x, p.y),
c10 AS (SELECT c.id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y, count(a.store) AS n
        FROM c9 c LEFT JOIN a10 a ON a.id = c.id GROUP BY c.id, c.x, c.y)
SELECT id::INT AS centroid_id, x::DOUBLE AS x, y::DOUBLE AS y, n::BIGINT AS n_points FROM c10
