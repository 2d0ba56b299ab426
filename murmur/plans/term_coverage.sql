-- For every keyword and every name that ever trended: the posts it matches, those that only it matches, and their authors.
WITH n AS (SELECT content AS name FROM track_keywords
           UNION ALL SELECT t.name FROM (SELECT unnest(trends) AS t FROM trend_snapshots)),
     w AS (SELECT list_transform(regexp_extract_all(name, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'),
                                 lambda x: lower(regexp_replace(x, '^[#@]', ''))) AS words FROM n WHERE name IS NOT NULL),
     terms AS (SELECT DISTINCT array_to_string(words, ' ') AS term, words FROM w WHERE len(words) > 0 AND NOT list_contains(words, '')),
     p AS (SELECT id, "user".id AS user_id, list_transform(regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'),
                  lambda t: lower(regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))) AS tokens FROM posts WHERE text IS NOT NULL),
     m AS (SELECT DISTINCT term, id, user_id FROM p JOIN terms ON list_has_all(p.tokens, terms.words)),
     s AS (SELECT id, min(term) AS term FROM m GROUP BY id HAVING count(DISTINCT term) = 1),
     o AS (SELECT term, count(*) AS only_posts FROM s GROUP BY term)
SELECT terms.term, count(DISTINCT m.id) AS posts, coalesce(any_value(o.only_posts), 0) AS only_posts, count(DISTINCT m.user_id) AS authors
FROM terms LEFT JOIN m USING (term) LEFT JOIN o USING (term) GROUP BY terms.term
