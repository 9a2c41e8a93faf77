WITH lines AS (
    SELECT line_id, log_file, date, ID, country, name, number, CVC, expire, IsLegit, reason
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country')
),
first_card AS (
    SELECT number, reg_seq, name, CVC, expire FROM (
        SELECT number, reg_seq, name, CVC, expire,
               row_number() OVER (PARTITION BY number ORDER BY reg_seq) AS rn
        FROM card_registry WHERE number IS NOT NULL
    ) WHERE rn = 1
),
screened AS (
    SELECT p.*,
           CASE WHEN p.country IN (SELECT code FROM deny_list) THEN 'Forbidden Country'
                WHEN f.number IS NOT NULL
                     AND p.name IS NOT DISTINCT FROM f.name
                     AND p.CVC IS NOT DISTINCT FROM f.CVC
                     AND p.expire IS NOT DISTINCT FROM f.expire THEN 'Card accepted'
                ELSE 'False Card'
           END AS new_reason
    FROM lines p LEFT JOIN first_card f ON p.number = f.number
)
SELECT line_id, reason, new_reason FROM screened WHERE new_reason IS DISTINCT FROM reason
