WITH ranked AS (
    SELECT value, msg_id, received_at,
           count(*) OVER (PARTITION BY value) AS copies,
           row_number() OVER (PARTITION BY value ORDER BY msg_id) AS first_rank,
           row_number() OVER (PARTITION BY value ORDER BY msg_id DESC) AS last_rank
    FROM bank_messages
)
SELECT f.value, f.copies, f.msg_id AS first_msg_id, l.msg_id AS last_msg_id,
       epoch_us(l.received_at) - epoch_us(f.received_at) AS span_us
FROM ranked f JOIN ranked l ON f.value = l.value AND f.first_rank = 1 AND l.last_rank = 1
WHERE f.copies >= 2
