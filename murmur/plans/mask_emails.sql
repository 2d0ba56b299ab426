-- Tokens holding '@' (with one following white-space character) become ' email '.
SELECT id, regexp_replace(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]*@[^\t\n\x0B\f\r\x{85}\p{Z}]*[\t\n\x0B\f\r\x{85}\p{Z}]?', ' email ', 'g') AS out FROM posts
