WITH p AS (SELECT DISTINCT * FROM panel_months)
SELECT fecha_dato, ncodpers, CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') AND trim(age) <> '-999999' THEN TRY_CAST(trim(age) AS INT) END AS age, CASE WHEN regexp_full_match(trim(antiguedad), '-?[0-9]+') AND trim(antiguedad) <> '-999999' THEN TRY_CAST(trim(antiguedad) AS INT) END AS seniority,
       TRY_CAST(trunc(TRY_CAST(indrel_1mes AS DOUBLE)) AS INT) AS rel_1mes, renta AS income, segmento, canal_entrada,
       (coalesce(ind_ahor_fin_ult1, 0) + coalesce(ind_aval_fin_ult1, 0) + coalesce(ind_cco_fin_ult1, 0) + coalesce(ind_cder_fin_ult1, 0) + coalesce(ind_cno_fin_ult1, 0) + coalesce(ind_ctju_fin_ult1, 0) + coalesce(ind_ctma_fin_ult1, 0) + coalesce(ind_ctop_fin_ult1, 0) + coalesce(ind_ctpp_fin_ult1, 0) + coalesce(ind_deco_fin_ult1, 0) + coalesce(ind_deme_fin_ult1, 0) + coalesce(ind_dela_fin_ult1, 0) + coalesce(ind_ecue_fin_ult1, 0) + coalesce(ind_fond_fin_ult1, 0) + coalesce(ind_hip_fin_ult1, 0) + coalesce(ind_plan_fin_ult1, 0) + coalesce(ind_pres_fin_ult1, 0) + coalesce(ind_reca_fin_ult1, 0) + coalesce(ind_tjcr_fin_ult1, 0) + coalesce(ind_valo_fin_ult1, 0) + coalesce(ind_viv_fin_ult1, 0) + coalesce(ind_nomina_ult1, 0) + coalesce(ind_nom_pens_ult1, 0) + coalesce(ind_recibo_ult1, 0))::INT AS n_products,
       ((ind_ahor_fin_ult1 IS NULL)::INT + (ind_aval_fin_ult1 IS NULL)::INT + (ind_cco_fin_ult1 IS NULL)::INT + (ind_cder_fin_ult1 IS NULL)::INT + (ind_cno_fin_ult1 IS NULL)::INT + (ind_ctju_fin_ult1 IS NULL)::INT + (ind_ctma_fin_ult1 IS NULL)::INT + (ind_ctop_fin_ult1 IS NULL)::INT + (ind_ctpp_fin_ult1 IS NULL)::INT + (ind_deco_fin_ult1 IS NULL)::INT + (ind_deme_fin_ult1 IS NULL)::INT + (ind_dela_fin_ult1 IS NULL)::INT + (ind_ecue_fin_ult1 IS NULL)::INT + (ind_fond_fin_ult1 IS NULL)::INT + (ind_hip_fin_ult1 IS NULL)::INT + (ind_plan_fin_ult1 IS NULL)::INT + (ind_pres_fin_ult1 IS NULL)::INT + (ind_reca_fin_ult1 IS NULL)::INT + (ind_tjcr_fin_ult1 IS NULL)::INT + (ind_valo_fin_ult1 IS NULL)::INT + (ind_viv_fin_ult1 IS NULL)::INT + (ind_nomina_ult1 IS NULL)::INT + (ind_nom_pens_ult1 IS NULL)::INT + (ind_recibo_ult1 IS NULL)::INT)::INT AS n_null_flags
FROM p
