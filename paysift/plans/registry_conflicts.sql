WITH rows_per_number AS (
    SELECT number, count(*) AS n_rows, min(reg_seq) AS first_seq
    FROM card_registry WHERE number IS NOT NULL GROUP BY number
),
versions AS (
    SELECT number, count(*) AS n_versions FROM (
        SELECT DISTINCT number, name, CVC, expire FROM card_registry WHERE number IS NOT NULL
    ) GROUP BY number
)
SELECT r.number, r.n_rows, v.n_versions, r.first_seq
FROM rows_per_number r JOIN versions v ON v.number = r.number
WHERE r.n_rows >= 2
