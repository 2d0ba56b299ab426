-- Runs of adjacent equal tokens kept once.
WITH t AS (SELECT id, regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+') AS tokens FROM posts)
SELECT id, array_to_string(list_filter(tokens, lambda x, i: i = 1 OR x <> tokens[i - 1]), ' ') AS out FROM t
