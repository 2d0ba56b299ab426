-- Posts by sentiment label for each worldwide trend list and topic, by the list in force when written.
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rk, text, created_at AS s FROM posts WHERE text IS NOT NULL),
     l AS (SELECT as_of, max(snapshot_id) AS snapshot_id, max_by(trends, snapshot_id) AS trends
           FROM trend_snapshots WHERE location.woeid = 1 GROUP BY as_of),
     e AS (SELECT snapshot_id, unnest(trends) AS t, generate_subscripts(trends, 1) AS pos FROM l),
     top AS (SELECT snapshot_id, t.name AS name,
                    row_number() OVER (PARTITION BY snapshot_id ORDER BY coalesce(t.tweet_volume, 0) DESC, pos DESC) AS rank
             FROM e QUALIFY rank <= 3),
     k AS (SELECT content AS kw FROM track_keywords WHERE keyword_id = 1),
     d AS (SELECT rk, text, timezone('UTC', coalesce(
         CASE WHEN regexp_matches(s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(s, 5), '%b %d %H:%M:%S %z %Y') END,
         try_strptime(s, '%b %d %H:%M:%S %z %Y'),
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(s, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END)) AS made FROM p),
     f AS (SELECT d.rk, d.text, l.snapshot_id, l.as_of FROM d ASOF JOIN l ON d.made >= CAST(l.as_of AS TIMESTAMP)),
     hit AS (SELECT rk, max_by(name, rank) AS name FROM f JOIN top ON top.snapshot_id = f.snapshot_id AND contains(f.text, top.name) GROUP BY rk),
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
             FROM p LEFT JOIN agg USING (rk))
SELECT f.snapshot_id, f.as_of, CASE WHEN contains(f.text, k.kw) THEN k.kw ELSE hit.name END AS topic, count(*) AS posts,
       count(*) FILTER (polarity > 0) AS positive, count(*) FILTER (polarity = 0) AS neutral, count(*) FILTER (polarity < 0) AS negative
FROM f CROSS JOIN k LEFT JOIN hit USING (rk) JOIN pol USING (rk) GROUP BY 1, 2, 3
