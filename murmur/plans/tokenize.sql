-- Maximal runs of non-white-space characters.
SELECT id, regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+') AS tokens FROM posts
