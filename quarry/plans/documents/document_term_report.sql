WITH f AS (SELECT path, name, try(decode(content)) AS t FROM doc_files WHERE lower(name) LIKE '%.pdf'),
c AS (SELECT path, name, t, regexp_replace(t, '[^A-Za-z0-9-]+', ' ', 'g') AS cl FROM f),
inv AS (SELECT path, name, string_split(path, '/')[-2] AS folder,
               CASE WHEN t IS NULL THEN 'Unreadable' WHEN length(cl) > 500 THEN 'Readable' ELSE 'ToCheck' END AS status,
               CASE WHEN t IS NOT NULL THEN length(cl) END::BIGINT AS n_chars,
               CASE WHEN t IS NULL THEN []::VARCHAR[]
                    ELSE list_sort(list_distinct(regexp_extract_all(cl, '01-[0-9]{8,}[xX0-9-]+'))) END AS refs
        FROM c),
d AS (SELECT path, try(decode(content)) AS t FROM doc_files),
m AS (SELECT path, unnest(regexp_extract_all(t, '\b(belt|housing|valve[ ]seat|gasket|bracket|rotor[ ]blade|fan[ ]cowl|seal[ ]ring)[ ]{0,2}:?[ ]{0,5}(red|blue|titanium|steel|grade[ ]A|grade[ ]B|anodised|cast)\b', 1)) AS term, unnest(regexp_extract_all(t, '\b(belt|housing|valve[ ]seat|gasket|bracket|rotor[ ]blade|fan[ ]cowl|seal[ ]ring)[ ]{0,2}:?[ ]{0,5}(red|blue|titanium|steel|grade[ ]A|grade[ ]B|anodised|cast)\b', 2)) AS value
      FROM d WHERE t IS NOT NULL),
p AS (SELECT path, list_sort(list_distinct(list(term || ':' || value))) AS pairs FROM m GROUP BY path)
SELECT inv.path, inv.status,
       list_sort(list_distinct(regexp_extract_all(d.t, '(?i)\b(?:rotor[ ]blade|valve[ ]seat|seal[ ]ring|fan[ ]cowl|bracket|housing|gasket|belt)\b'))) AS terms, inv.refs,
       list_sort(list_distinct(regexp_extract_all(d.t, 'MSN:?\s*[0-9]+'))) AS msn,
       coalesce(p.pairs, []::VARCHAR[]) AS pairs
FROM inv JOIN d ON d.path = inv.path LEFT JOIN p ON p.path = inv.path
WHERE inv.status IN ('Readable', 'ToCheck')
