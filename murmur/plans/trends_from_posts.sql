-- For every full hour, the 50 hashtags that most posts of the 24 hours before use.
WITH p AS (SELECT id, coalesce(extended_tweet.full_text, text) AS text, created_at AS s FROM posts),
     d AS (SELECT id, text, timezone('UTC', coalesce(
         CASE WHEN regexp_matches(s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(s, 5), '%b %d %H:%M:%S %z %Y') END,
         try_strptime(s, '%b %d %H:%M:%S %z %Y'),
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(s, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END)) AS made FROM p),
     u AS (SELECT id, made, unnest(list_filter(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1),
                                             lambda t: regexp_matches(t, '\p{L}'))) AS spelling
           FROM d WHERE made IS NOT NULL AND text IS NOT NULL),
     w AS (SELECT DISTINCT id, spelling, lower(spelling) AS tag, date_trunc('hour', made) + to_hours(k) AS as_of
           FROM u CROSS JOIN range(1, 25) r(k)),
     r AS (SELECT as_of, tag, count(DISTINCT id) AS volume,
                  row_number() OVER (PARTITION BY as_of ORDER BY count(DISTINCT id) DESC, tag) - 1 AS pos
           FROM w GROUP BY as_of, tag QUALIFY pos < 50),
     n AS (SELECT as_of, tag, spelling FROM w GROUP BY as_of, tag, spelling
           QUALIFY row_number() OVER (PARTITION BY as_of, tag ORDER BY count(DISTINCT id) DESC, spelling) = 1)
SELECT as_of, pos, '#' || spelling AS name, volume AS tweet_volume FROM r JOIN n USING (as_of, tag)
