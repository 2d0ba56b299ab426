-- From each '(' to the first ')' deleted.
SELECT id, regexp_replace(text, '\([^)]*\)', '', 'g') AS out FROM posts
