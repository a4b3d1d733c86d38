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
    AND NOT EXISTS (SELECT 1 FROM held_before h WHERE h.ncodpers = c.ncodpers AND h.mi = c.mi AND h.product = c.product))
SELECT ncodpers, fecha_dato, product, product_index FROM adds
