WITH f AS (SELECT path, name, try(decode(content)) AS t FROM doc_files WHERE lower(name) LIKE '%.pdf'),
c AS (SELECT path, name, t, regexp_replace(t, '[^A-Za-z0-9-]+', ' ', 'g') AS cl FROM f),
inv AS (SELECT path, name, string_split(path, '/')[-2] AS folder,
               CASE WHEN t IS NULL THEN 'Unreadable' WHEN length(cl) > 500 THEN 'Readable' ELSE 'ToCheck' END AS status,
               CASE WHEN t IS NOT NULL THEN length(cl) END::BIGINT AS n_chars,
               CASE WHEN t IS NULL THEN []::VARCHAR[]
                    ELSE list_sort(list_distinct(regexp_extract_all(cl, '01-[0-9]{8,}[xX0-9-]+'))) END AS refs
        FROM c)
SELECT path, name, folder, status, n_chars, refs FROM inv
