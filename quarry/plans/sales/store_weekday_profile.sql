WITH d AS (SELECT DISTINCT * FROM store_days), o AS (SELECT * FROM d WHERE open = 1 AND sales IS NOT NULL)
SELECT store, day_of_week, count(*)::BIGINT AS open_days, avg(sales)::DOUBLE AS sales_mean,
       stddev_samp(sales)::DOUBLE AS sales_std, median(sales)::DOUBLE AS sales_median,
       avg((promo = 1)::INT)::DOUBLE AS promo_share
FROM o GROUP BY store, day_of_week
