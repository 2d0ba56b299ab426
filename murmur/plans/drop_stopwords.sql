-- Tokens that are not stop words of any language (case-sensitive).
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words),
     t AS (SELECT id, regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+') AS tokens FROM posts)
SELECT id, array_to_string(list_filter(tokens, lambda x: NOT list_contains(words, x)), ' ') AS out FROM t, sw
