-- Posts whose text is present and does not start with 'RT @'.
SELECT id, text FROM posts WHERE text IS NOT NULL AND NOT starts_with(text, 'RT @')
