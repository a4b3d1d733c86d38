WITH d AS (SELECT DISTINCT * FROM store_days),
t AS (SELECT * FROM d WHERE sales IS NOT NULL),
dates AS (SELECT DISTINCT sale_date FROM t ORDER BY sale_date DESC LIMIT 42),
cut AS (SELECT min(sale_date) AS c FROM dates),
h AS (SELECT store, day_of_week, promo, avg(sales) AS p FROM t, cut WHERE sale_date < cut.c AND open = 1
      GROUP BY ALL),
e AS (SELECT t.sales AS y, h.p FROM t JOIN h ON h.store = t.store AND h.day_of_week = t.day_of_week AND h.promo = t.promo
      WHERE t.sale_date >= (SELECT c FROM cut) AND t.open = 1)
SELECT count(*)::BIGINT AS n_rows,
       sqrt(avg(CASE WHEN y <> 0 THEN ((y - p) / y) ^ 2 ELSE 0 END))::DOUBLE AS rmspe
FROM e
