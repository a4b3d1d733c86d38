WITH d AS (SELECT DISTINCT * FROM store_days), o AS (SELECT * FROM d WHERE open = 1 AND sales IS NOT NULL),
b AS (SELECT min(sales)::DOUBLE AS lo, max(sales)::DOUBLE AS hi, (max(sales) - min(sales))::DOUBLE / 20 AS w FROM o),
g AS (SELECT range::INT AS bin FROM range(20)),
x AS (SELECT CASE WHEN b.w = 0 THEN 0
                  ELSE (SELECT max(g.bin) FROM g WHERE b.lo + g.bin * b.w <= o.sales) END AS bin
      FROM o, b)
SELECT g.bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper,
       (SELECT count(*) FROM x WHERE x.bin = g.bin)::BIGINT AS count
FROM g, b WHERE b.lo IS NOT NULL
