-- A frame is its header and a series of zigzag numbers, some of them followed by a text.
WITH spelled AS (
    SELECT *, list_concat(
               [(strlen(purchase_id), purchase_id), (customer_id, '')],
               if(len(book_ids) > 0, [(len(book_ids), '')], []),
               [(strlen(book), book) FOR book IN book_ids],
               [(0, '')],
               if(packet IS NULL, [(0, '')], [(1, ''), (strlen(packet), packet)]),
               [(total_amount, '')]) AS parts
    FROM purchases WHERE list_count(book_ids) = len(book_ids)
), zigzagged AS (
    SELECT *, [(if(p[1] < 0, -2 * p[1]::HUGEINT - 1, 2 * p[1]::HUGEINT), p[2]) FOR p IN parts] AS pieces
    FROM spelled
)
SELECT log_partition, log_offset, record_time, purchase_id AS record_key,
       unhex('0000000015' || array_to_string(
           [array_to_string(
               [printf('%02x', ((p[1] >> shift) % 128)::INT + if(p[1] >> (shift + 7) > 0, 128, 0))
                FOR shift IN range(0, 64, 7) IF shift = 0 OR p[1] >> shift > 0], '') || hex(p[2])
            FOR p IN pieces], '')) AS payload
FROM zigzagged
