-- Creation time as 'yyyy-MM-dd HH:mm:ss+00:00' text in UTC.
WITH p AS (SELECT id, created_at AS s FROM posts)
SELECT id, strftime(timezone('UTC', coalesce(
         CASE WHEN regexp_matches(s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(s, 5), '%b %d %H:%M:%S %z %Y') END,
         try_strptime(s, '%b %d %H:%M:%S %z %Y'),
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(s, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END)), '%Y-%m-%d %H:%M:%S+00:00') AS created_at FROM p
