WITH p AS (SELECT DISTINCT * FROM panel_months),
a AS (SELECT ncodpers, min(fecha_dato) AS first_month, max(fecha_dato) AS last_month,
             count(DISTINCT fecha_dato)::INT AS months_present FROM p GROUP BY ncodpers)
SELECT a.ncodpers, a.first_month, a.last_month, a.months_present, l.segmento, l.renta AS income,
       (coalesce(l.ind_ahor_fin_ult1, 0) + coalesce(l.ind_aval_fin_ult1, 0) + coalesce(l.ind_cco_fin_ult1, 0) + coalesce(l.ind_cder_fin_ult1, 0) + coalesce(l.ind_cno_fin_ult1, 0) + coalesce(l.ind_ctju_fin_ult1, 0) + coalesce(l.ind_ctma_fin_ult1, 0) + coalesce(l.ind_ctop_fin_ult1, 0) + coalesce(l.ind_ctpp_fin_ult1, 0) + coalesce(l.ind_deco_fin_ult1, 0) + coalesce(l.ind_deme_fin_ult1, 0) + coalesce(l.ind_dela_fin_ult1, 0) + coalesce(l.ind_ecue_fin_ult1, 0) + coalesce(l.ind_fond_fin_ult1, 0) + coalesce(l.ind_hip_fin_ult1, 0) + coalesce(l.ind_plan_fin_ult1, 0) + coalesce(l.ind_pres_fin_ult1, 0) + coalesce(l.ind_reca_fin_ult1, 0) + coalesce(l.ind_tjcr_fin_ult1, 0) + coalesce(l.ind_valo_fin_ult1, 0) + coalesce(l.ind_viv_fin_ult1, 0) + coalesce(l.ind_nomina_ult1, 0) + coalesce(l.ind_nom_pens_ult1, 0) + coalesce(l.ind_recibo_ult1, 0))::INT AS n_products
FROM a JOIN p l ON l.ncodpers = a.ncodpers AND l.fecha_dato = a.last_month
