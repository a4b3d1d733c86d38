WITH d AS (SELECT path, try(decode(content)) AS t FROM doc_files),
s AS (SELECT path, list_sort(list_distinct(regexp_extract_all(t, '(?i)\b(?:belt|housing|valve[ ]seat|gasket|bracket|rotor[ ]blade|fan[ ]cowl|seal[ ]ring)\b[\p{L}\p{N}_:, ]+\b(?:red|blue|titanium|steel|grade[ ]A|grade[ ]B|anodised|cast)\b(?:\s|$)'))) AS spans FROM d WHERE t IS NOT NULL)
SELECT path, spans FROM s WHERE len(spans) > 0
