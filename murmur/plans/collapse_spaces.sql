-- Each run of Unicode white space becomes one space.
SELECT id, regexp_replace(text, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g') AS out FROM posts
