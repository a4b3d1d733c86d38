WITH d AS (SELECT DISTINCT * FROM store_days WHERE sales IS NOT NULL)
SELECT store, date_trunc('month', sale_date)::DATE AS month,
       count(*) FILTER (WHERE open = 1)::BIGINT AS open_days, sum(sales)::BIGINT AS sales_sum,
       coalesce(sum(customers), 0)::BIGINT AS customers_sum
FROM d GROUP BY ALL
