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
t AS (SELECT max(mi) AS t FROM m),
pop AS (SELECT pr.product_index, count(a.ncodpers) AS n FROM prods pr
        LEFT JOIN adds a ON a.product_index = pr.product_index AND a.mi < (SELECT t FROM t) GROUP BY pr.product_index),
rk AS (SELECT product_index, n, row_number() OVER (ORDER BY n DESC, product_index) AS r FROM pop),
cust AS (SELECT a.ncodpers FROM pm a JOIN pm b ON a.ncodpers = b.ncodpers AND b.mi = a.mi - 1 WHERE a.mi = (SELECT t FROM t)),
prevflags AS (SELECT u.ncodpers, pr.product_index, u.v FROM u JOIN prods pr USING (product) WHERE u.mi = (SELECT t FROM t) - 1),
cand AS (SELECT c.ncodpers, rk.product_index, rk.r FROM cust c CROSS JOIN rk
         JOIN prevflags f ON f.ncodpers = c.ncodpers AND f.product_index = rk.product_index
         WHERE f.v IS DISTINCT FROM 1),
recs AS (SELECT ncodpers, product_index, row_number() OVER (PARTITION BY ncodpers ORDER BY r) AS pos FROM cand QUALIFY pos <= 7),
act AS (SELECT ncodpers, product_index FROM adds WHERE mi = (SELECT t FROM t)),
nact AS (SELECT ncodpers, count(*) AS na FROM act GROUP BY ncodpers),
hits AS (SELECT r.ncodpers, r.pos, (a.product_index IS NOT NULL)::INT AS hit FROM recs r LEFT JOIN act a USING (ncodpers, product_index)),
prec AS (SELECT ncodpers, pos, hit, sum(hit) OVER (PARTITION BY ncodpers ORDER BY pos) AS cum FROM hits),
ap AS (SELECT c.ncodpers, coalesce(sum(CASE WHEN hit = 1 THEN cum / pos END) / least(max(na), 7), 0) AS ap
       FROM cust c LEFT JOIN prec USING (ncodpers) LEFT JOIN nact USING (ncodpers) GROUP BY c.ncodpers)
SELECT count(*)::BIGINT AS n_customers, coalesce(avg(ap), 0)::DOUBLE AS map_at_7 FROM ap
