WITH flags AS (
    SELECT reg_seq,
           coalesce(NOT regexp_full_match(number, '[0-9]{16}'), true) AS bad_number,
           coalesce(NOT regexp_full_match(CVC, '[0-9]{3}'), true) AS bad_cvc,
           coalesce(NOT regexp_full_match(expire, '(0[1-9]|1[0-2])/[0-9]{2}'), true) AS bad_expire,
           coalesce(name = '' OR regexp_matches(name, '^\s') OR regexp_matches(name, '\s$'), true) AS bad_name
    FROM card_registry
)
SELECT * FROM flags WHERE bad_number OR bad_cvc OR bad_expire OR bad_name
