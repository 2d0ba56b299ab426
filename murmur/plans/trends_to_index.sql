-- One row per listed trend of each distinct snapshot.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM trend_snapshots),
     e AS (SELECT snapshot_id, as_of, location, unnest(trends) AS t, generate_subscripts(trends, 1) - 1 AS pos FROM s)
SELECT snapshot_id, timezone('UTC', as_of) AS as_of, location.name AS location_name, location.woeid AS woeid,
       CAST(pos AS INTEGER) AS pos, t.name AS name, t.url AS url, t.query AS query, t.tweet_volume AS tweet_volume
FROM e
