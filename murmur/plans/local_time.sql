-- Full feed-format creation time as Europe/Paris wall-clock text.
WITH p AS (SELECT id, created_at AS s FROM posts),
     t AS (SELECT id, CASE WHEN regexp_matches(s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
                           THEN try_strptime(substr(s, 5), '%b %d %H:%M:%S %z %Y') END AS ts FROM p)
SELECT id, strftime(timezone('Europe/Paris', ts), '%Y-%m-%d %H:%M:%S') AS local_time FROM t
