WITH p AS (SELECT DISTINCT fecha_dato, ncodpers, age, antiguedad, renta FROM panel_months)
SELECT fecha_dato, ncodpers,
       round_even((least(greatest(coalesce((CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') AND trim(age) <> '-999999' THEN TRY_CAST(trim(age) AS INT) END)::DOUBLE, 40), 20), 90) - 20) / (90 - 20) * 10000, 0) / 10000 AS age_scaled,
       round_even((least(greatest(coalesce((CASE WHEN regexp_full_match(trim(antiguedad), '-?[0-9]+') AND trim(antiguedad) <> '-999999' THEN TRY_CAST(trim(antiguedad) AS INT) END)::DOUBLE, 0), 0), 256) - 0) / (256 - 0) * 10000, 0) / 10000 AS seniority_scaled,
       round_even((least(greatest(coalesce((renta)::DOUBLE, 101850), 0), 1500000) - 0) / (1500000 - 0) * 1000000, 0) / 1000000 AS income_scaled
FROM p
