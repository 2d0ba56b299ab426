-- Tokens without a decimal digit, joined by single spaces.
SELECT id,
       array_to_string(list_filter(regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda t: NOT regexp_matches(t, '\p{Nd}')), ' ') AS out
FROM posts
