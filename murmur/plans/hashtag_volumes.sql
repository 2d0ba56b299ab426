-- Posts and distinct authors per UTC day and lower-cased hashtag.
WITH p AS (SELECT created_at AS s, "user".id AS user_id,
                  list_distinct(list_transform(list_filter(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1),
                                                           lambda t: regexp_matches(t, '\p{L}')), lambda t: lower(t))) AS tags
           FROM posts WHERE text IS NOT NULL),
     d AS (SELECT CAST(timezone('UTC', coalesce(
         CASE WHEN regexp_matches(s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(s, 5), '%b %d %H:%M:%S %z %Y') END,
         try_strptime(s, '%b %d %H:%M:%S %z %Y'),
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(s, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END)) AS DATE) AS day, user_id, tags FROM p),
     u AS (SELECT day, user_id, unnest(tags) AS hashtag FROM d WHERE day IS NOT NULL)
SELECT day, hashtag, count(*) AS posts, count(DISTINCT user_id) AS authors FROM u GROUP BY day, hashtag
