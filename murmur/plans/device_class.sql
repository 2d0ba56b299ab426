-- Device class of each post's client string.
SELECT id,
       CASE WHEN source IS NULL THEN NULL
            WHEN contains(source, 'Android') THEN 'Android'
            WHEN contains(source, 'iPhone') THEN 'iPhone'
            WHEN contains(source, 'iPad') THEN 'iPad'
            WHEN contains(source, 'Web App') THEN 'Web App'
            ELSE 'Unknown' END AS device
FROM posts
