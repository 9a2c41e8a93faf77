WITH card AS (
    SELECT replace(number, ' ', '') AS digits FROM card_registry
    WHERE regexp_full_match(replace(number, ' ', ''), '[0-9]{16}') ORDER BY reg_seq LIMIT 1
)
SELECT 'card_registry' AS source, reg_seq AS record_id, 'removed' AS action FROM card_registry, card
WHERE contains(replace(coalesce(name, ''), ' ', ''), digits) OR contains(replace(coalesce(number, ''), ' ', ''), digits)
   OR contains(replace(coalesce(CVC, ''), ' ', ''), digits) OR contains(replace(coalesce(expire, ''), ' ', ''), digits)
UNION ALL
SELECT 'bank_messages', msg_id, 'removed' FROM bank_messages, card WHERE contains(replace(value, ' ', ''), digits)
UNION ALL
SELECT DISTINCT 'server_messages', msg_id, 'removed' FROM server_messages, card WHERE contains(replace(value, ' ', ''), digits)
UNION ALL
SELECT 'verdict_log', line_id,
       CASE WHEN reason IN ('Card accepted', 'False Card', 'Forbidden Country') THEN 'blanked' ELSE 'removed' END
FROM verdict_log, card
WHERE contains(replace(coalesce(name, ''), ' ', ''), digits) OR contains(replace(coalesce(number, ''), ' ', ''), digits)
   OR contains(replace(coalesce(CVC, ''), ' ', ''), digits) OR contains(replace(coalesce(expire, ''), ' ', ''), digits)
