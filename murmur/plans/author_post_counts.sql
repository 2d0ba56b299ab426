-- Posts per exact screen name.
SELECT "user".screen_name AS screen_name, count(*) AS posts
FROM posts WHERE "user".screen_name IS NOT NULL GROUP BY 1
