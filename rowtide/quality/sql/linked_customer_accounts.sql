WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM cur_customers
), reach AS (
    SELECT customer_id, customer_id AS linked_id FROM uses
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach
    JOIN uses ours ON ours.customer_id = linked_id AND ours.address != ''
    JOIN uses theirs USING (address)
)
SELECT customer_id, min(linked_id) AS group_id, count(DISTINCT linked_id) AS group_size
FROM reach
GROUP BY ALL
