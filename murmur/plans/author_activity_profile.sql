-- Activity, names, period, mean polarity and usual device per author account.
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rk, * FROM posts WHERE "user".id IS NOT NULL),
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
     z AS (SELECT p."user".id AS user_id, p."user".screen_name AS screen_name, p."user".verified AS verified,
                  timezone('UTC', coalesce(
    CASE WHEN regexp_matches(p.created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(p.created_at, 5), '%b %d %H:%M:%S %z %Y') END,
    try_strptime(p.created_at, '%b %d %H:%M:%S %z %Y'),
    CASE WHEN regexp_full_match(p.created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(p.created_at || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
    CASE WHEN regexp_full_match(p.created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(p.created_at, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END)) AS ts, CASE WHEN p.source IS NULL THEN NULL WHEN contains(p.source, 'Android') THEN 'Android'
                 WHEN contains(p.source, 'iPhone') THEN 'iPhone' WHEN contains(p.source, 'iPad') THEN 'iPad'
                 WHEN contains(p.source, 'Web App') THEN 'Web App' ELSE 'Unknown' END AS device, pol.polarity
           FROM p JOIN pol USING (rk)),
     dev AS (SELECT user_id, device, count(*) AS c FROM z WHERE device IS NOT NULL GROUP BY 1, 2),
     top_dev AS (SELECT user_id, arg_min(device, (-c, device)) AS top_device FROM dev GROUP BY 1)
SELECT z.user_id, count(*) AS posts, count(DISTINCT screen_name) AS names, min(ts) AS first_post, max(ts) AS last_post,
       avg(polarity) AS avg_polarity, any_value(top_dev.top_device) AS top_device, bool_or(verified) AS verified
FROM z LEFT JOIN top_dev USING (user_id)
GROUP BY z.user_id
