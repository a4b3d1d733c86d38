WITH p AS (SELECT DISTINCT ncodpers, age, segmento, canal_entrada FROM panel_months
           WHERE fecha_dato = (SELECT max(fecha_dato) FROM panel_months)),
q AS (SELECT segmento, ncodpers, CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') AND trim(age) <> '-999999' THEN TRY_CAST(trim(age) AS INT) END AS age, canal_entrada FROM p),
ch AS (SELECT segmento, canal_entrada, count(*) AS n FROM q WHERE canal_entrada IS NOT NULL GROUP BY ALL),
best AS (SELECT segmento, canal_entrada FROM ch
         QUALIFY row_number() OVER (PARTITION BY segmento ORDER BY n DESC, canal_entrada) = 1),
s AS (SELECT segmento, count(*)::BIGINT AS customers, median(age)::DOUBLE AS median_age FROM q GROUP BY segmento)
SELECT s.segmento, s.customers, s.median_age, b.canal_entrada AS modal_channel
FROM s LEFT JOIN best b ON s.segmento IS NOT DISTINCT FROM b.segmento
