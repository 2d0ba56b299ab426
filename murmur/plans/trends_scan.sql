-- Trends of every distinct snapshot with their list positions.
WITH s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, trends FROM trend_snapshots),
     e AS (SELECT snapshot_id, unnest(trends) AS t, generate_subscripts(trends, 1) - 1 AS pos FROM s)
SELECT snapshot_id, CAST(pos AS INTEGER) AS pos, t.name AS name, t.tweet_volume AS tweet_volume FROM e
