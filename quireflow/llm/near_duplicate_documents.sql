WITH RECURSIVE worded AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS n, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT n, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                 lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW w AS (PARTITION BY n ORDER BY place)
    QUALIFY place = 1 OR lead(word, 4) OVER w IS NOT NULL
), sizes AS (
    SELECT n, doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (n) GROUP BY ALL
), links AS (
    SELECT a.n, b.n AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.n <> b.n
    JOIN sizes x ON x.n = a.n JOIN sizes y ON y.n = b.n
    GROUP BY a.n, b.n, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), reached(n, other) AS (
    SELECT n, n FROM sizes
    UNION
    SELECT reached.n, links.other FROM reached JOIN links ON links.n = reached.other
)
SELECT s.doc_id, s.size AS n_shingles,
       (SELECT min(o.doc_id) FROM reached r JOIN sizes o ON o.n = r.other WHERE r.n = s.n) AS component_id,
       (SELECT count(*) FROM links WHERE links.n = s.n) AS n_links
FROM sizes s
