-- Screen name, UTC feed time as text, and whole text.
WITH p AS (SELECT id, created_at AS s, "user".screen_name AS u, coalesce(extended_tweet.full_text, text) AS txt FROM posts),
     t AS (SELECT id, u, txt, CASE WHEN regexp_matches(s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
                                   THEN try_strptime(substr(s, 5), '%b %d %H:%M:%S %z %Y') END AS ts FROM p)
SELECT id, u AS "user", strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS date, txt AS text FROM t
