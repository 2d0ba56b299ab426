-- Per snapshot: top three trends, then the keyword of keyword file 1.
WITH s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, trends FROM trend_snapshots),
     e AS (SELECT snapshot_id, unnest(trends) AS t, generate_subscripts(trends, 1) AS pos FROM s),
     r AS (SELECT snapshot_id, t.name AS term, coalesce(t.tweet_volume, 0) AS tweet_volume,
                  row_number() OVER (PARTITION BY snapshot_id ORDER BY coalesce(t.tweet_volume, 0) DESC, pos DESC) AS priority
           FROM e),
     top AS (SELECT * FROM r WHERE priority <= 3),
     m AS (SELECT s.snapshot_id, count(top.term) AS m FROM s LEFT JOIN top USING (snapshot_id) GROUP BY 1),
     k AS (SELECT content FROM track_keywords WHERE keyword_id = 1)
SELECT snapshot_id, CAST(priority AS INTEGER) AS priority, term, tweet_volume, false AS is_keyword FROM top
UNION ALL
SELECT snapshot_id, CAST(m + 1 AS INTEGER), k.content, CAST(NULL AS BIGINT), true FROM m, k
