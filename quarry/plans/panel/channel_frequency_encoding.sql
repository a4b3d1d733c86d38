WITH l AS (SELECT ncodpers, canal_entrada FROM (SELECT DISTINCT ncodpers, fecha_dato, canal_entrada FROM panel_months)
           QUALIFY row_number() OVER (PARTITION BY ncodpers ORDER BY fecha_dato DESC) = 1),
c AS (SELECT canal_entrada, count(*) AS n FROM l WHERE canal_entrada IS NOT NULL GROUP BY canal_entrada)
SELECT l.ncodpers, l.canal_entrada, c.n::BIGINT AS channel_customers FROM l LEFT JOIN c ON l.canal_entrada = c.canal_entrada
