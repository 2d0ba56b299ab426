-- The ten cleaning steps applied in order to each post's text.
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rk, * FROM posts),
     s1 AS (SELECT rk, regexp_replace(text, '(?:https?://|www\.)[^\t\n\x0B\f\r\x{85}\p{Z}]+|[^\t\n\x0B\f\r\x{85}\p{Z}]+\.(?:net|com|org|info|edu|gov|uk|de|ca|jp|fr|au|us|ru|ch|it|nel|se|no|es|mil)[^\t\n\x0B\f\r\x{85}\p{Z}]*[\t\n\x0B\f\r\x{85}\p{Z}]?', 'website ', 'g') AS x FROM p),
     s2 AS (SELECT rk, regexp_replace(x, '[^\t\n\x0B\f\r\x{85}\p{Z}]*@[^\t\n\x0B\f\r\x{85}\p{Z}]*[\t\n\x0B\f\r\x{85}\p{Z}]?', ' email ', 'g') AS x FROM s1),
     s3 AS (SELECT rk, regexp_replace(x, '<[^>\n]*>', '', 'g') AS x FROM s2),
     s4 AS (SELECT rk, regexp_replace(x, '\([^)]*\)', '', 'g') AS x FROM s3),
     s5 AS (SELECT rk, array_to_string(list_filter(regexp_extract_all(x, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda t: NOT regexp_matches(t, '\p{Nd}')), ' ') AS x FROM s4),
     s6 AS (SELECT rk, regexp_replace(x, '[[:punct:]’]', '', 'g') AS x FROM s5),
     s7t AS (SELECT rk, regexp_extract_all(x, '[^\t\n\x0B\f\r\x{85}\p{Z}]+') AS t FROM s6),
     s7 AS (SELECT rk, array_to_string(list_filter(t, lambda y, i: i = 1 OR y <> t[i - 1]), ' ') AS x FROM s7t),
     s8 AS (SELECT rk, regexp_replace(x, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g') AS x FROM s7),
     s9 AS (SELECT rk, regexp_replace(x, '[[:punct:]]', '', 'g') AS x FROM s8),
     sw AS (SELECT list(DISTINCT word) AS words FROM stop_words),
     cleaned AS (SELECT rk, array_to_string(list_filter(regexp_extract_all(x, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda y: NOT list_contains(words, y)), ' ') AS x
                 FROM s9, sw)
SELECT p.id, cleaned.x AS out FROM p JOIN cleaned USING (rk)
