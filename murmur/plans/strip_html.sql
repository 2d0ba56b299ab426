-- Tags within a line deleted.
SELECT id, regexp_replace(text, '<[^>\n]*>', '', 'g') AS out FROM posts
