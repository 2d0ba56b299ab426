-- Keyword-topic messages set aside, with the reason.
WITH k AS (SELECT content FROM track_keywords WHERE keyword_id = 1),
     raw AS (SELECT m.*, try(decode(m.value)) AS txt FROM post_messages m, k WHERE m.topic = 'feed_stream_' || k.content),
     checked AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj FROM raw),
     reasoned AS (SELECT *, CASE WHEN NOT is_obj THEN 'malformed'
                                 WHEN json_extract_string(txt, '$.text') IS NULL OR json_extract_string(txt, '$.created_at') IS NULL
                                   OR json_extract_string(txt, '$.source') IS NULL OR json_extract_string(txt, '$.user.created_at') IS NULL
                                 THEN 'missing_fields' END AS reason
                  FROM checked)
SELECT topic_partition, msg_offset, reason, value FROM reasoned WHERE reason IS NOT NULL
