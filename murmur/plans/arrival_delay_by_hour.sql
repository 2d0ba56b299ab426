-- Valid messages per UTC arrival hour, how many came over 600 s late, and the largest delay.
WITH k AS (SELECT content FROM track_keywords WHERE keyword_id = 1),
     raw AS (SELECT m.*, try(decode(m.value)) AS txt FROM post_messages m, k WHERE m.topic = 'feed_stream_' || k.content),
     checked AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj FROM raw),
     reasoned AS (SELECT *, CASE WHEN NOT is_obj THEN 'malformed'
                                 WHEN json_extract_string(txt, '$.text') IS NULL OR json_extract_string(txt, '$.created_at') IS NULL
                                   OR json_extract_string(txt, '$.source') IS NULL OR json_extract_string(txt, '$.user.created_at') IS NULL
                                 THEN 'missing_fields' END AS reason
                  FROM checked),
     valid AS (SELECT topic_partition, msg_offset, received_at,
       CASE WHEN json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(txt, '$.id') AS BIGINT) END AS id,
       json_extract_string(txt, '$.created_at') AS created_at,
       json_extract_string(txt, '$.text') AS text,
       json_extract_string(txt, '$.source') AS source,
       CASE WHEN json_type(txt, '$.truncated') IN ('BOOLEAN') THEN CAST(json_extract(txt, '$.truncated') AS BOOLEAN) END AS truncated,
       json_extract_string(txt, '$.lang') AS lang,
       CASE WHEN json_type(txt, '$.user') = 'OBJECT' THEN struct_pack(
           id := CASE WHEN json_type(txt, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(txt, '$.user.id') AS BIGINT) END,
           screen_name := json_extract_string(txt, '$.user.screen_name'),
           followers_count := CASE WHEN json_type(txt, '$.user.followers_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(txt, '$.user.followers_count') AS BIGINT) END,
           statuses_count := CASE WHEN json_type(txt, '$.user.statuses_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(txt, '$.user.statuses_count') AS BIGINT) END,
           verified := CASE WHEN json_type(txt, '$.user.verified') IN ('BOOLEAN') THEN CAST(json_extract(txt, '$.user.verified') AS BOOLEAN) END,
           created_at := json_extract_string(txt, '$.user.created_at')) END AS "user",
       CASE WHEN json_type(txt, '$.extended_tweet') = 'OBJECT'
            THEN struct_pack(full_text := json_extract_string(txt, '$.extended_tweet.full_text')) END AS extended_tweet
     FROM reasoned WHERE reason IS NULL),
     d AS (SELECT timezone('UTC', date_trunc('hour', received_at)) AS hour,
                  CAST(floor((epoch_us(received_at) - epoch_us(timezone('UTC', coalesce(
    CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END,
    try_strptime(created_at, '%b %d %H:%M:%S %z %Y'),
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_at || ' +0000', '%Y-%m-%d %H:%M:%S %z') END,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(substr(created_at, 1, 19) || ' +0000', '%Y-%m-%dT%H:%M:%S %z') END)) AT TIME ZONE 'UTC')) / 1000000) AS BIGINT) AS delay
           FROM valid)
SELECT hour, count(*) AS messages, count(*) FILTER (WHERE delay > 600) AS late, max(delay) AS max_delay FROM d GROUP BY hour
