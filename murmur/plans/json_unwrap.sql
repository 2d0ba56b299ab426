-- Compact posts decoded from twice-encoded (or plain) JSON messages.
WITH raw AS (SELECT topic_partition, msg_offset, try(decode(value)) AS v FROM post_messages WHERE topic = 'compact_posts'),
     inner_text AS (SELECT topic_partition, msg_offset,
                           CASE WHEN starts_with(ltrim(v, ' '), '"')
                                THEN CASE WHEN json_valid(v) THEN json_extract_string(v, '$') END
                                ELSE v END AS txt
                    FROM raw),
     obj AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj FROM inner_text),
     un AS (SELECT topic_partition, msg_offset,
                   CASE WHEN is_obj THEN json_extract_string(txt, '$.user') END AS "user",
                   CASE WHEN is_obj THEN json_extract_string(txt, '$.date') END AS date,
                   CASE WHEN is_obj THEN json_extract_string(txt, '$.text') END AS text
            FROM obj)
SELECT topic_partition, msg_offset, "user", date, text FROM un
