WITH RECURSIVE versions AS (
    SELECT customer_id, image.* FROM customer_states WHERE image IS NOT NULL
), marks AS (
    SELECT DISTINCT * FROM (
        SELECT customer_id, unnest([
            [translate(trim(email, ' '),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')],
            [first_name, last_name, street, house_number, zip, country]
        ]) AS mark
        FROM versions
    )
    WHERE list_count(mark) = len(mark) AND NOT list_contains(mark, '')
), reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM versions
    UNION
    SELECT b.customer_id, r.member
    FROM reach r JOIN marks a ON a.customer_id = r.customer_id JOIN marks b ON b.mark = a.mark
    WHERE b.customer_id > r.member
)
SELECT customer_id, min(member) AS group_id, count(*) OVER (PARTITION BY min(member)) AS group_size
FROM reach GROUP BY customer_id
