-- Every post's fields as loaded back from CSV; empty fields read as NULL.
SELECT id, nullif(created_at, '') AS created_at, nullif(text, '') AS text, nullif(source, '') AS source,
       nullif(lang, '') AS lang
FROM posts
