-- How often, when and where each trend name reached the top three.
WITH s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, as_of, location.woeid AS woeid, trends FROM trend_snapshots),
     e AS (SELECT snapshot_id, as_of, woeid, unnest(trends) AS t, generate_subscripts(trends, 1) AS pos FROM s),
     r AS (SELECT snapshot_id, as_of, woeid, t.name AS name,
                  row_number() OVER (PARTITION BY snapshot_id ORDER BY coalesce(t.tweet_volume, 0) DESC, pos DESC) AS rank
           FROM e)
SELECT name, count(DISTINCT snapshot_id) AS snapshots, CAST(min(rank) AS INTEGER) AS best_rank,
       timezone('UTC', min(as_of)) AS first_seen, timezone('UTC', max(as_of)) AS last_seen, count(DISTINCT woeid) AS places
FROM r WHERE rank <= 3 GROUP BY name
