WITH m AS (SELECT fecha_dato, (row_number() OVER (ORDER BY fecha_dato) - 1)::INT AS mi FROM (SELECT DISTINCT fecha_dato FROM panel_months)),
p AS (SELECT DISTINCT fecha_dato, ncodpers, ind_actividad_cliente, tiprel_1mes, segmento FROM panel_months),
pm AS (SELECT p.*, m.mi FROM p JOIN m USING (fecha_dato)),
w AS (SELECT m.fecha_dato, pm.ncodpers, pm.ind_actividad_cliente AS a, pm.tiprel_1mes AS r, pm.segmento AS s
      FROM m JOIN pm ON pm.mi BETWEEN m.mi - 2 AND m.mi)
SELECT fecha_dato, ncodpers,
       coalesce((min(a) <> max(a))::INT, 0) AS chg_activity,
       coalesce((min(r) <> max(r))::INT, 0) AS chg_relation,
       coalesce((min(s) <> max(s))::INT, 0) AS chg_segment
FROM w GROUP BY fecha_dato, ncodpers
