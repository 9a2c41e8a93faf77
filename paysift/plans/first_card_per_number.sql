WITH first_card AS (
    SELECT number, reg_seq, name, CVC, expire FROM (
        SELECT number, reg_seq, name, CVC, expire,
               row_number() OVER (PARTITION BY number ORDER BY reg_seq) AS rn
        FROM card_registry WHERE number IS NOT NULL
    ) WHERE rn = 1
)
SELECT number, reg_seq, name, CVC, expire FROM first_card
