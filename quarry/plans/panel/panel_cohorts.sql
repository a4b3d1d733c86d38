WITH m AS (SELECT fecha_dato, (row_number() OVER (ORDER BY fecha_dato) - 1)::INT AS mi FROM (SELECT DISTINCT fecha_dato FROM panel_months)),
c AS (SELECT DISTINCT fecha_dato, ncodpers FROM panel_months),
cm AS (SELECT c.ncodpers, m.mi FROM c JOIN m USING (fecha_dato)),
j AS (SELECT coalesce(a.mi, b.mi + 1) AS mi, a.ncodpers IS NOT NULL AS now, b.ncodpers IS NOT NULL AS was
      FROM cm a FULL JOIN cm b ON a.ncodpers = b.ncodpers AND a.mi = b.mi + 1)
SELECT m.fecha_dato, sum(now::INT)::BIGINT AS customers, sum((now AND was)::INT)::BIGINT AS retained,
       sum((now AND NOT was)::INT)::BIGINT AS new_customers, sum((was AND NOT now)::INT)::BIGINT AS lost
FROM j JOIN m ON m.mi = j.mi
WHERE j.mi > 0
GROUP BY m.fecha_dato
