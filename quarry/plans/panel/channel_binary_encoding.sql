WITH d AS (SELECT DISTINCT canal_entrada FROM panel_months),
k AS (SELECT canal_entrada, (row_number() OVER (ORDER BY canal_entrada) - 1)::INT AS code FROM d WHERE canal_entrada IS NOT NULL),
a AS (SELECT canal_entrada, code FROM k
      UNION ALL SELECT NULL, (SELECT count(*) FROM k)::INT FROM d WHERE canal_entrada IS NULL),
w AS (SELECT CASE WHEN max(code) > 0 THEN length(bin(max(code))) ELSE 0 END AS width FROM a)
SELECT canal_entrada, code, lpad(bin(code), greatest(width, length(bin(code)))::INT, '0') AS bits FROM a, w
