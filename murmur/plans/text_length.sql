-- Code points of each post's raw text.
SELECT id, CAST(length(text) AS INTEGER) AS nb_characters FROM posts
