-- The ten posts most relevant to each trend name and keyword (BM25).
WITH q AS (SELECT DISTINCT query FROM (SELECT t.name AS query FROM (SELECT unnest(trends) AS t FROM trend_snapshots)
                                       UNION ALL SELECT content FROM track_keywords) WHERE query IS NOT NULL),
     qw AS (SELECT DISTINCT query, lower(unnest(regexp_extract_all(query, '[\p{L}\p{Nd}]+'))) AS word FROM q),
     p AS (SELECT DISTINCT id, coalesce(extended_tweet.full_text, text) AS text FROM posts),
     d AS (SELECT row_number() OVER () AS rk, id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
           FROM p WHERE regexp_matches(text, '[\p{L}\p{Nd}]')),
     s AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM d),
     f AS (SELECT rk, id, size, word, count(*) AS f FROM (SELECT rk, id, len(words) AS size, unnest(words) AS word FROM d) GROUP BY ALL),
     n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
     r AS (SELECT query, rk, id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
           FROM qw JOIN f USING (word) JOIN n USING (word) CROSS JOIN s GROUP BY query, rk, id)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS INTEGER) AS rank, id, score FROM r QUALIFY rank <= 10
