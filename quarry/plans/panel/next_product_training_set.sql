WITH prods AS (SELECT * FROM (VALUES ('ind_ahor_fin_ult1', 0), ('ind_aval_fin_ult1', 1), ('ind_cco_fin_ult1', 2), ('ind_cder_fin_ult1', 3), ('ind_cno_fin_ult1', 4), ('ind_ctju_fin_ult1', 5), ('ind_ctma_fin_ult1', 6), ('ind_ctop_fin_ult1', 7), ('ind_ctpp_fin_ult1', 8), ('ind_deco_fin_ult1', 9), ('ind_deme_fin_ult1', 10), ('ind_dela_fin_ult1', 11), ('ind_ecue_fin_ult1', 12), ('ind_fond_fin_ult1', 13), ('ind_hip_fin_ult1', 14), ('ind_plan_fin_ult1', 15), ('ind_pres_fin_ult1', 16), ('ind_reca_fin_ult1', 17), ('ind_tjcr_fin_ult1', 18), ('ind_valo_fin_ult1', 19), ('ind_viv_fin_ult1', 20), ('ind_nomina_ult1', 21), ('ind_nom_pens_ult1', 22), ('ind_recibo_ult1', 23)) v(product, product_index)),
m AS (SELECT fecha_dato, (row_number() OVER (ORDER BY fecha_dato) - 1)::INT AS mi FROM (SELECT DISTINCT fecha_dato FROM panel_months)),
p AS (SELECT DISTINCT fecha_dato, ncodpers, ind_ahor_fin_ult1, ind_aval_fin_ult1, ind_cco_fin_ult1, ind_cder_fin_ult1, ind_cno_fin_ult1, ind_ctju_fin_ult1, ind_ctma_fin_ult1, ind_ctop_fin_ult1, ind_ctpp_fin_ult1, ind_deco_fin_ult1, ind_deme_fin_ult1, ind_dela_fin_ult1, ind_ecue_fin_ult1, ind_fond_fin_ult1, ind_hip_fin_ult1, ind_plan_fin_ult1, ind_pres_fin_ult1, ind_reca_fin_ult1, ind_tjcr_fin_ult1, ind_valo_fin_ult1, ind_viv_fin_ult1, ind_nomina_ult1, ind_nom_pens_ult1, ind_recibo_ult1 FROM panel_months),
pm AS (SELECT p.*, m.mi FROM p JOIN m USING (fecha_dato)),
u AS (SELECT ncodpers, fecha_dato, mi, product, v FROM pm UNPIVOT INCLUDE NULLS (v FOR product IN (ind_ahor_fin_ult1, ind_aval_fin_ult1, ind_cco_fin_ult1, ind_cder_fin_ult1, ind_cno_fin_ult1, ind_ctju_fin_ult1, ind_ctma_fin_ult1, ind_ctop_fin_ult1, ind_ctpp_fin_ult1, ind_deco_fin_ult1, ind_deme_fin_ult1, ind_dela_fin_ult1, ind_ecue_fin_ult1, ind_fond_fin_ult1, ind_hip_fin_ult1, ind_plan_fin_ult1, ind_pres_fin_ult1, ind_reca_fin_ult1, ind_tjcr_fin_ult1, ind_valo_fin_ult1, ind_viv_fin_ult1, ind_nomina_ult1, ind_nom_pens_ult1, ind_recibo_ult1))),
held_before AS (SELECT ncodpers, mi + 1 AS mi, product FROM u WHERE v IS NULL OR v <> 0),
adds AS (
  SELECT c.ncodpers, c.fecha_dato, c.mi, c.product, pr.product_index
  FROM u c JOIN prods pr USING (product)
  WHERE c.v = 1 AND c.mi > 0
    AND NOT EXISTS (SELECT 1 FROM held_before h WHERE h.ncodpers = c.ncodpers AND h.mi = c.mi AND h.product = c.product)),
pa AS (SELECT DISTINCT * FROM panel_months),
pp AS (SELECT pa.*, m.mi FROM pa JOIN m USING (fecha_dato))
SELECT a.ncodpers, a.fecha_dato, a.product_index, CASE WHEN regexp_full_match(trim(c.age), '-?[0-9]+') AND trim(c.age) <> '-999999' THEN TRY_CAST(trim(c.age) AS INT) END AS age, CASE WHEN regexp_full_match(trim(c.antiguedad), '-?[0-9]+') AND trim(c.antiguedad) <> '-999999' THEN TRY_CAST(trim(c.antiguedad) AS INT) END AS seniority,
       c.renta AS income, c.segmento,
       CASE WHEN l1.ncodpers IS NULL THEN [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0] ELSE [coalesce(l1.ind_ahor_fin_ult1, 0), coalesce(l1.ind_aval_fin_ult1, 0), coalesce(l1.ind_cco_fin_ult1, 0), coalesce(l1.ind_cder_fin_ult1, 0), coalesce(l1.ind_cno_fin_ult1, 0), coalesce(l1.ind_ctju_fin_ult1, 0), coalesce(l1.ind_ctma_fin_ult1, 0), coalesce(l1.ind_ctop_fin_ult1, 0), coalesce(l1.ind_ctpp_fin_ult1, 0), coalesce(l1.ind_deco_fin_ult1, 0), coalesce(l1.ind_deme_fin_ult1, 0), coalesce(l1.ind_dela_fin_ult1, 0), coalesce(l1.ind_ecue_fin_ult1, 0), coalesce(l1.ind_fond_fin_ult1, 0), coalesce(l1.ind_hip_fin_ult1, 0), coalesce(l1.ind_plan_fin_ult1, 0), coalesce(l1.ind_pres_fin_ult1, 0), coalesce(l1.ind_reca_fin_ult1, 0), coalesce(l1.ind_tjcr_fin_ult1, 0), coalesce(l1.ind_valo_fin_ult1, 0), coalesce(l1.ind_viv_fin_ult1, 0), coalesce(l1.ind_nomina_ult1, 0), coalesce(l1.ind_nom_pens_ult1, 0), coalesce(l1.ind_recibo_ult1, 0)] END::INT[] AS lag_1,
       CASE WHEN l2.ncodpers IS NULL THEN [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0] ELSE [coalesce(l2.ind_ahor_fin_ult1, 0), coalesce(l2.ind_aval_fin_ult1, 0), coalesce(l2.ind_cco_fin_ult1, 0), coalesce(l2.ind_cder_fin_ult1, 0), coalesce(l2.ind_cno_fin_ult1, 0), coalesce(l2.ind_ctju_fin_ult1, 0), coalesce(l2.ind_ctma_fin_ult1, 0), coalesce(l2.ind_ctop_fin_ult1, 0), coalesce(l2.ind_ctpp_fin_ult1, 0), coalesce(l2.ind_deco_fin_ult1, 0), coalesce(l2.ind_deme_fin_ult1, 0), coalesce(l2.ind_dela_fin_ult1, 0), coalesce(l2.ind_ecue_fin_ult1, 0), coalesce(l2.ind_fond_fin_ult1, 0), coalesce(l2.ind_hip_fin_ult1, 0), coalesce(l2.ind_plan_fin_ult1, 0), coalesce(l2.ind_pres_fin_ult1, 0), coalesce(l2.ind_reca_fin_ult1, 0), coalesce(l2.ind_tjcr_fin_ult1, 0), coalesce(l2.ind_valo_fin_ult1, 0), coalesce(l2.ind_viv_fin_ult1, 0), coalesce(l2.ind_nomina_ult1, 0), coalesce(l2.ind_nom_pens_ult1, 0), coalesce(l2.ind_recibo_ult1, 0)] END::INT[] AS lag_2,
       CASE WHEN l3.ncodpers IS NULL THEN [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0] ELSE [coalesce(l3.ind_ahor_fin_ult1, 0), coalesce(l3.ind_aval_fin_ult1, 0), coalesce(l3.ind_cco_fin_ult1, 0), coalesce(l3.ind_cder_fin_ult1, 0), coalesce(l3.ind_cno_fin_ult1, 0), coalesce(l3.ind_ctju_fin_ult1, 0), coalesce(l3.ind_ctma_fin_ult1, 0), coalesce(l3.ind_ctop_fin_ult1, 0), coalesce(l3.ind_ctpp_fin_ult1, 0), coalesce(l3.ind_deco_fin_ult1, 0), coalesce(l3.ind_deme_fin_ult1, 0), coalesce(l3.ind_dela_fin_ult1, 0), coalesce(l3.ind_ecue_fin_ult1, 0), coalesce(l3.ind_fond_fin_ult1, 0), coalesce(l3.ind_hip_fin_ult1, 0), coalesce(l3.ind_plan_fin_ult1, 0), coalesce(l3.ind_pres_fin_ult1, 0), coalesce(l3.ind_reca_fin_ult1, 0), coalesce(l3.ind_tjcr_fin_ult1, 0), coalesce(l3.ind_valo_fin_ult1, 0), coalesce(l3.ind_viv_fin_ult1, 0), coalesce(l3.ind_nomina_ult1, 0), coalesce(l3.ind_nom_pens_ult1, 0), coalesce(l3.ind_recibo_ult1, 0)] END::INT[] AS lag_3,
       CASE WHEN l4.ncodpers IS NULL THEN [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0] ELSE [coalesce(l4.ind_ahor_fin_ult1, 0), coalesce(l4.ind_aval_fin_ult1, 0), coalesce(l4.ind_cco_fin_ult1, 0), coalesce(l4.ind_cder_fin_ult1, 0), coalesce(l4.ind_cno_fin_ult1, 0), coalesce(l4.ind_ctju_fin_ult1, 0), coalesce(l4.ind_ctma_fin_ult1, 0), coalesce(l4.ind_ctop_fin_ult1, 0), coalesce(l4.ind_ctpp_fin_ult1, 0), coalesce(l4.ind_deco_fin_ult1, 0), coalesce(l4.ind_deme_fin_ult1, 0), coalesce(l4.ind_dela_fin_ult1, 0), coalesce(l4.ind_ecue_fin_ult1, 0), coalesce(l4.ind_fond_fin_ult1, 0), coalesce(l4.ind_hip_fin_ult1, 0), coalesce(l4.ind_plan_fin_ult1, 0), coalesce(l4.ind_pres_fin_ult1, 0), coalesce(l4.ind_reca_fin_ult1, 0), coalesce(l4.ind_tjcr_fin_ult1, 0), coalesce(l4.ind_valo_fin_ult1, 0), coalesce(l4.ind_viv_fin_ult1, 0), coalesce(l4.ind_nomina_ult1, 0), coalesce(l4.ind_nom_pens_ult1, 0), coalesce(l4.ind_recibo_ult1, 0)] END::INT[] AS lag_4,
       CASE WHEN l5.ncodpers IS NULL THEN [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0] ELSE [coalesce(l5.ind_ahor_fin_ult1, 0), coalesce(l5.ind_aval_fin_ult1, 0), coalesce(l5.ind_cco_fin_ult1, 0), coalesce(l5.ind_cder_fin_ult1, 0), coalesce(l5.ind_cno_fin_ult1, 0), coalesce(l5.ind_ctju_fin_ult1, 0), coalesce(l5.ind_ctma_fin_ult1, 0), coalesce(l5.ind_ctop_fin_ult1, 0), coalesce(l5.ind_ctpp_fin_ult1, 0), coalesce(l5.ind_deco_fin_ult1, 0), coalesce(l5.ind_deme_fin_ult1, 0), coalesce(l5.ind_dela_fin_ult1, 0), coalesce(l5.ind_ecue_fin_ult1, 0), coalesce(l5.ind_fond_fin_ult1, 0), coalesce(l5.ind_hip_fin_ult1, 0), coalesce(l5.ind_plan_fin_ult1, 0), coalesce(l5.ind_pres_fin_ult1, 0), coalesce(l5.ind_reca_fin_ult1, 0), coalesce(l5.ind_tjcr_fin_ult1, 0), coalesce(l5.ind_valo_fin_ult1, 0), coalesce(l5.ind_viv_fin_ult1, 0), coalesce(l5.ind_nomina_ult1, 0), coalesce(l5.ind_nom_pens_ult1, 0), coalesce(l5.ind_recibo_ult1, 0)] END::INT[] AS lag_5
FROM adds a JOIN pp c ON c.ncodpers = a.ncodpers AND c.mi = a.mi
LEFT JOIN pp l1 ON l1.ncodpers = a.ncodpers AND l1.mi = a.mi - 1
LEFT JOIN pp l2 ON l2.ncodpers = a.ncodpers AND l2.mi = a.mi - 2
LEFT JOIN pp l3 ON l3.ncodpers = a.ncodpers AND l3.mi = a.mi - 3
LEFT JOIN pp l4 ON l4.ncodpers = a.ncodpers AND l4.mi = a.mi - 4
LEFT JOIN pp l5 ON l5.ncodpers = a.ncodpers AND l5.mi = a.mi - 5
WHERE a.fecha_dato >= DATE '2015-06-28'
