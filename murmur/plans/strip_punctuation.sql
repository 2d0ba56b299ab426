-- ASCII punctuation deleted.
SELECT id, regexp_replace(text, '[[:punct:]]', '', 'g') AS out FROM posts
