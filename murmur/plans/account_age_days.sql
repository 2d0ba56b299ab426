-- Whole days from account creation to 2026-04-01 00:00 UTC.
WITH p AS (SELECT id, "user".created_at AS s FROM posts),
     t AS (SELECT id, timezone('UTC', coalesce(
         CASE WHEN regexp_matches(s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(s, 5), '%b %d %H:%M:%S %z %Y') END,
         try_strptime(s, '%b %d %H:%M:%S %z %Y'),
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(s, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END)) AS ts FROM p)
SELECT id, CAST(floor((epoch_us(TIMESTAMP '2026-04-01 00:00:00') - epoch_us(ts)) / 86400000000) AS BIGINT) AS user_age
FROM t
