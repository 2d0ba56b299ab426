-- Character 1- to 3-gram counts per language over the training samples.
WITH tr AS (SELECT lang, regexp_extract_all(lower(text), '\p{L}+') AS runs FROM lang_samples WHERE sample_id % 5 <> 0),
     r AS (SELECT lang, ' ' || unnest(runs) || ' ' AS w FROM tr),
     g AS (SELECT lang, unnest(list_concat(
                    [substr(w, i, 1) FOR i IN range(2, length(w))],
                    [substr(w, i, 2) FOR i IN range(1, length(w))],
                    [substr(w, i, 3) FOR i IN range(1, length(w) - 1)])) AS gram FROM r)
SELECT lang, gram, count(*) AS n FROM g GROUP BY lang, gram
