WITH d AS (SELECT path, try(decode(content)) AS t FROM doc_files),
m AS (SELECT path, unnest(regexp_extract_all(t, '\b(belt|housing|valve[ ]seat|gasket|bracket|rotor[ ]blade|fan[ ]cowl|seal[ ]ring)[ ]{0,2}:?[ ]{0,5}(red|blue|titanium|steel|grade[ ]A|grade[ ]B|anodised|cast)\b', 1)) AS term, unnest(regexp_extract_all(t, '\b(belt|housing|valve[ ]seat|gasket|bracket|rotor[ ]blade|fan[ ]cowl|seal[ ]ring)[ ]{0,2}:?[ ]{0,5}(red|blue|titanium|steel|grade[ ]A|grade[ ]B|anodised|cast)\b', 2)) AS value
      FROM d WHERE t IS NOT NULL)
SELECT path, term, value, count(*)::BIGINT AS n FROM m GROUP BY path, term, value
