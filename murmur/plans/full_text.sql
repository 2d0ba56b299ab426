-- Extended text when present, else text.
SELECT id, coalesce(extended_tweet.full_text, text) AS full_text FROM posts
