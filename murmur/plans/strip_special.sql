-- ASCII punctuation and the right single quote deleted.
SELECT id, regexp_replace(text, '[[:punct:]’]', '', 'g') AS out FROM posts
