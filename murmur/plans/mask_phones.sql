-- 3-3-4 digit phone numbers become ' phone number '.
SELECT id, regexp_replace(text, '\(?\p{Nd}{3}\P{Nd}{0,3}\p{Nd}{3}\P{Nd}{0,3}\p{Nd}{4}', ' phone number ', 'g') AS out
FROM posts
