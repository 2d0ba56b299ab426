-- Posts matching any tracked term (whole words, any case), with the terms matched in priority order.
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rk, * FROM posts),
     d AS (SELECT max_by(trends, (as_of, snapshot_id)) AS trends FROM trend_snapshots WHERE location.woeid = 1),
     e AS (SELECT unnest(trends) AS t, generate_subscripts(trends, 1) AS pos FROM d),
     top AS (SELECT t.name AS name, row_number() OVER (ORDER BY coalesce(t.tweet_volume, 0) DESC, pos DESC) AS rank FROM e
             QUALIFY rank <= 3),
     k AS (SELECT content AS kw FROM track_keywords WHERE keyword_id = 1),
     terms AS (SELECT name AS term, rank AS priority FROM top
               UNION ALL SELECT kw, (SELECT count(*) FROM top) + 1 FROM k),
     words AS (SELECT term, priority,
                      list_transform(regexp_extract_all(term, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda w: lower(regexp_replace(w, '^[#@]', ''))) AS ws
               FROM terms),
     ptok AS (SELECT rk, list_transform(regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'),
                         lambda t: lower(regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))) AS toks FROM p),
     m AS (SELECT ptok.rk, list(words.term ORDER BY words.priority) AS terms
           FROM ptok JOIN words ON len(words.ws) > 0 AND NOT list_contains(words.ws, '') AND list_has_all(ptok.toks, words.ws)
           GROUP BY ptok.rk)
SELECT p.id, m.terms FROM p JOIN m USING (rk)
