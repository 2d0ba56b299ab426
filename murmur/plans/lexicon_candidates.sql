-- Words of posts that neither the lexicon scores nor the modifiers or stop words list, with the labels of their posts.
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rk, * FROM posts WHERE text IS NOT NULL),
     tk AS (SELECT rk, list_filter(list_transform(regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'),
        lambda t: lower(regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))), lambda t: t <> '') AS tokens FROM p),
     u AS (SELECT rk, tokens, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS i FROM tk),
     sc AS (SELECT u.rk, l.polarity * CASE WHEN u.i > 1 AND m.intensity IS NOT NULL THEN m.intensity
                                          WHEN u.i > 1 AND m.negates THEN -0.5 ELSE 1 END AS score
            FROM u JOIN lexicon l ON l.word = u.tok AND l.polarity IS NOT NULL
            LEFT JOIN modifiers m ON u.i > 1 AND m.word = u.tokens[u.i - 1]),
     agg AS (SELECT rk, sum(score) AS total, count(*) AS n FROM sc GROUP BY rk),
     pol AS (SELECT p.rk, CASE WHEN p.text IS NULL THEN NULL WHEN agg.n IS NULL THEN 0.0
                               ELSE greatest(-1.0, least(1.0, CAST(agg.total AS DOUBLE) / agg.n)) END AS polarity
             FROM p LEFT JOIN agg USING (rk)),
     w AS (SELECT DISTINCT rk, lang, unnest(list_transform(
                 list_filter(regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda t: NOT regexp_matches(t, '[@#]')),
                 lambda t: lower(regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')))) AS word FROM p)
SELECT lang, word, count(*) AS posts, count(*) FILTER (polarity > 0) AS positive, count(*) FILTER (polarity < 0) AS negative,
       (count(*) FILTER (polarity > 0) - count(*) FILTER (polarity < 0)) / count(*) AS leaning
FROM w JOIN pol USING (rk)
WHERE regexp_full_match(word, '\p{L}+') AND word NOT IN (SELECT word FROM lexicon WHERE polarity IS NOT NULL)
      AND word NOT IN (SELECT word FROM modifiers) AND word NOT IN (SELECT word FROM stop_words)
GROUP BY lang, word
