-- Links, www. addresses and dotted domain-like tokens become 'website '.
SELECT id,
       regexp_replace(text,
         '(?:https?://|www\.)[^\t\n\x0B\f\r\x{85}\p{Z}]+|[^\t\n\x0B\f\r\x{85}\p{Z}]+\.(?:net|com|org|info|edu|gov|uk|de|ca|jp|fr|au|us|ru|ch|it|nel|se|no|es|mil)[^\t\n\x0B\f\r\x{85}\p{Z}]*[\t\n\x0B\f\r\x{85}\p{Z}]?',
         'website ', 'g') AS out
FROM posts
