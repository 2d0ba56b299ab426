-- The three highest-volume trends per snapshot (NULL volume = 0, ties to the later position).
WITH s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, trends FROM trend_snapshots),
     e AS (SELECT snapshot_id, unnest(trends) AS t, generate_subscripts(trends, 1) AS pos FROM s),
     r AS (SELECT snapshot_id, t.name AS name, coalesce(t.tweet_volume, 0) AS tweet_volume,
                  row_number() OVER (PARTITION BY snapshot_id ORDER BY coalesce(t.tweet_volume, 0) DESC, pos DESC) AS rank
           FROM e)
SELECT snapshot_id, CAST(rank AS INTEGER) AS rank, name, tweet_volume FROM r WHERE rank <= 3
