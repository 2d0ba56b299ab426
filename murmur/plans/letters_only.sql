-- Every code point other than a-z and '_' becomes a space.
SELECT id, regexp_replace(text, '[^a-z_]', ' ', 'g') AS out FROM posts
