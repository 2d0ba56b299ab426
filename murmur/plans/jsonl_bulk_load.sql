-- Every post's id, text and language, as loaded back from JSON lines.
SELECT id, text, lang FROM posts
