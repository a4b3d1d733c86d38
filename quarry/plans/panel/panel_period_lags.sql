WITH m AS (SELECT fecha_dato, (row_number() OVER (ORDER BY fecha_dato) - 1)::INT AS mi FROM (SELECT DISTINCT fecha_dato FROM panel_months)),
p AS (SELECT DISTINCT * FROM panel_months),
pm AS (SELECT fecha_dato, ncodpers, m.mi, (coalesce(ind_ahor_fin_ult1, 0) + coalesce(ind_aval_fin_ult1, 0) + coalesce(ind_cco_fin_ult1, 0) + coalesce(ind_cder_fin_ult1, 0) + coalesce(ind_cno_fin_ult1, 0) + coalesce(ind_ctju_fin_ult1, 0) + coalesce(ind_ctma_fin_ult1, 0) + coalesce(ind_ctop_fin_ult1, 0) + coalesce(ind_ctpp_fin_ult1, 0) + coalesce(ind_deco_fin_ult1, 0) + coalesce(ind_deme_fin_ult1, 0) + coalesce(ind_dela_fin_ult1, 0) + coalesce(ind_ecue_fin_ult1, 0) + coalesce(ind_fond_fin_ult1, 0) + coalesce(ind_hip_fin_ult1, 0) + coalesce(ind_plan_fin_ult1, 0) + coalesce(ind_pres_fin_ult1, 0) + coalesce(ind_reca_fin_ult1, 0) + coalesce(ind_tjcr_fin_ult1, 0) + coalesce(ind_valo_fin_ult1, 0) + coalesce(ind_viv_fin_ult1, 0) + coalesce(ind_nomina_ult1, 0) + coalesce(ind_nom_pens_ult1, 0) + coalesce(ind_recibo_ult1, 0))::INT AS n FROM p JOIN m USING (fecha_dato))
SELECT a.fecha_dato, a.ncodpers, a.n AS n_products,
       coalesce(b1.n, 0)::INT AS prod_lag1, coalesce(b2.n, 0)::INT AS prod_lag2, coalesce(b3.n, 0)::INT AS prod_lag3
FROM pm a
LEFT JOIN pm b1 ON b1.ncodpers = a.ncodpers AND b1.mi = a.mi - 1
LEFT JOIN pm b2 ON b2.ncodpers = a.ncodpers AND b2.mi = a.mi - 2
LEFT JOIN pm b3 ON b3.ncodpers = a.ncodpers AND b3.mi = a.mi - 3
