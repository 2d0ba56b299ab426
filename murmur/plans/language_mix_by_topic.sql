-- Posts per tracked topic and platform language, with their share of the topic.
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rk, * FROM posts),
     d AS (SELECT max_by(trends, (as_of, snapshot_id)) AS trends FROM trend_snapshots WHERE location.woeid = 1),
     e AS (SELECT unnest(trends) AS t, generate_subscripts(trends, 1) AS pos FROM d),
     top AS (SELECT t.name AS name, row_number() OVER (ORDER BY coalesce(t.tweet_volume, 0) DESC, pos DESC) AS rank FROM e
             QUALIFY rank <= 3),
     k AS (SELECT content AS kw FROM track_keywords WHERE keyword_id = 1),
     hit AS (SELECT rk, max_by(name, rank) AS name FROM p JOIN top ON contains(p.text, top.name) GROUP BY rk),
     tagged AS (SELECT rk, CASE WHEN p.text IS NULL THEN NULL WHEN contains(p.text, k.kw) THEN k.kw ELSE hit.name END AS topic
                FROM p CROSS JOIN k LEFT JOIN hit USING (rk)),
     c AS (SELECT tagged.topic, p.lang, count(*) AS posts FROM p JOIN tagged USING (rk) GROUP BY 1, 2)
SELECT topic, lang, posts, posts / sum(posts) OVER (PARTITION BY topic) AS share FROM c
