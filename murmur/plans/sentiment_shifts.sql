-- Posts by sentiment per topic and UTC hour, beside those of the topic's 168 hours before.
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rk, * FROM posts WHERE text IS NOT NULL),
     d AS (SELECT max_by(trends, (as_of, snapshot_id)) AS trends FROM trend_snapshots WHERE location.woeid = 1),
     e AS (SELECT unnest(trends) AS t, generate_subscripts(trends, 1) AS pos FROM d),
     top AS (SELECT t.name AS name, row_number() OVER (ORDER BY coalesce(t.tweet_volume, 0) DESC, pos DESC) AS rank FROM e
             QUALIFY rank <= 3),
     k AS (SELECT content AS kw FROM track_keywords WHERE keyword_id = 1),
     hit AS (SELECT rk, max_by(name, rank) AS name FROM p JOIN top ON contains(p.text, top.name) GROUP BY rk),
     tagged AS (SELECT rk, CASE WHEN p.text IS NULL THEN NULL WHEN contains(p.text, k.kw) THEN k.kw ELSE hit.name END AS topic
                FROM p CROSS JOIN k LEFT JOIN hit USING (rk)),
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
     hours AS (SELECT tagged.topic, date_trunc('hour', timezone('UTC', coalesce(
    CASE WHEN regexp_matches(p.created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(p.created_at, 5), '%b %d %H:%M:%S %z %Y') END,
    try_strptime(p.created_at, '%b %d %H:%M:%S %z %Y'),
    CASE WHEN regexp_full_match(p.created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(p.created_at || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
    CASE WHEN regexp_full_match(p.created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(p.created_at, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END))) AS hour,
                      count(*) AS posts, count(*) FILTER (pol.polarity > 0) AS positive, count(*) FILTER (pol.polarity < 0) AS negative
               FROM p JOIN tagged USING (rk) JOIN pol USING (rk) GROUP BY 1, 2),
     b AS (SELECT h.topic, h.hour, any_value(h.posts) AS posts, any_value(h.positive) AS positive, any_value(h.negative) AS negative,
                  coalesce(sum(e.posts), 0) AS base_posts, coalesce(sum(e.positive), 0) AS base_positive, coalesce(sum(e.negative), 0) AS base_negative
           FROM hours h LEFT JOIN hours e ON e.topic IS NOT DISTINCT FROM h.topic AND e.hour < h.hour AND e.hour >= h.hour - INTERVAL 168 HOUR
           WHERE h.hour IS NOT NULL GROUP BY h.topic, h.hour)
SELECT *, (positive - negative) / posts - (base_positive - base_negative) / nullif(base_posts, 0) AS shift FROM b
