-- Posts in the default language list.
SELECT id, lang FROM posts WHERE lang IN ('en')
