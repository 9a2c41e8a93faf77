WITH good AS (
    SELECT msg_id, CAST(value AS JSON) AS j FROM bank_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
payments AS (
    SELECT msg_id, j->>'number' AS number, j->>'name' AS name, j->>'CVC' AS CVC, j->>'expire' AS expire,
           coalesce(j->>'country' IN (SELECT code FROM deny_list WHERE code IS NOT NULL), false) AS denied
    FROM good
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT unnest(['date', 'ID', 'country', 'name', 'number', 'CVC', 'expire']) AS k)
        WHERE coalesce(json_type(j, '$.' || k), 'none') NOT IN ('VARCHAR', 'NULL')
    )
),
repaired AS (
    SELECT reg_seq, trim(name, ' ') AS name, replace(number, ' ', '') AS number,
           CASE WHEN regexp_full_match(CVC, '[0-9]{1,2}') THEN lpad(CVC, 3, '0') ELSE CVC END AS CVC,
           CASE WHEN regexp_full_match(expire, '[0-9]/[0-9]{2}') THEN '0' || expire ELSE expire END AS expire
    FROM card_registry
),
firsts AS (
    SELECT false AS mended, reg_seq, name, number, CVC, expire FROM card_registry
    WHERE number IS NOT NULL QUALIFY row_number() OVER (PARTITION BY number ORDER BY reg_seq) = 1
    UNION ALL
    SELECT true, reg_seq, name, number, CVC, expire FROM repaired
    WHERE number IS NOT NULL QUALIFY row_number() OVER (PARTITION BY number ORDER BY reg_seq) = 1
),
accepted AS (
    SELECT p.msg_id, max(f.reg_seq) FILTER (WHERE NOT mended) AS before, max(f.reg_seq) FILTER (WHERE mended) AS after
    FROM payments p JOIN firsts f ON p.number = f.number AND NOT denied AND p.name IS NOT DISTINCT FROM f.name
        AND p.CVC IS NOT DISTINCT FROM f.CVC AND p.expire IS NOT DISTINCT FROM f.expire
    GROUP BY p.msg_id
)
SELECT r.reg_seq, r.name, r.number, r.CVC, r.expire,
       (r.name, r.number, r.CVC, r.expire) IS DISTINCT FROM (s.name, s.number, s.CVC, s.expire) AS repaired,
       (SELECT count(*) FROM accepted WHERE before IS NULL AND after = r.reg_seq) AS n_recovered,
       (SELECT count(*) FROM accepted WHERE after IS NULL AND before = r.reg_seq) AS n_lost
FROM repaired r JOIN card_registry s USING (reg_seq)
