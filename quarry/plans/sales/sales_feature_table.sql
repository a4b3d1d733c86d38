WITH d AS (SELECT DISTINCT * FROM store_days)
SELECT d.store, d.sale_date, d.row_id, d.sales, year(d.sale_date)::INT AS year, month(d.sale_date)::INT AS month,
       day(d.sale_date)::INT AS day, d.day_of_week, d.promo, d.school_holiday,
       coalesce(s.competition_distance, 0)::DOUBLE AS competition_distance,
       coalesce(s.competition_open_since_month, 0)::INT AS competition_open_since_month,
       coalesce(s.competition_open_since_year, 0)::INT AS competition_open_since_year,
       coalesce(s.promo2, 0)::INT AS promo2, coalesce(s.promo2_since_week, 0)::INT AS promo2_since_week,
       coalesce(s.promo2_since_year, 0)::INT AS promo2_since_year,
       (s.store_type = 'a')::INT AS store_type_a, (s.store_type = 'b')::INT AS store_type_b,
       (s.store_type = 'c')::INT AS store_type_c, (s.store_type = 'd')::INT AS store_type_d,
       (s.assortment = 'a')::INT AS assortment_a, (s.assortment = 'b')::INT AS assortment_b,
       (s.assortment = 'c')::INT AS assortment_c
FROM d JOIN stores s ON s.store = d.store
WHERE d.open IS NULL OR d.open <> 0
