WITH parsed AS (
    SELECT line_id, number, ID, country, lower(IsLegit) = 'false' AS rejected,
           CASE WHEN regexp_full_match(date, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y/%m/%d %H:%M:%S') END AS ts
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country')
),
timed AS (
    SELECT *, CAST(epoch(ts) AS BIGINT) AS s FROM parsed WHERE ts IS NOT NULL
)
SELECT line_id,
       CASE WHEN number IS NOT NULL THEN count(*) OVER (PARTITION BY number ORDER BY s RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS card_lines_1h,
       CASE WHEN number IS NOT NULL THEN count(*) FILTER (WHERE rejected) OVER (PARTITION BY number ORDER BY s RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) END AS card_rejected_24h,
       CASE WHEN number IS NOT NULL THEN s - max(s) OVER (PARTITION BY number ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS card_gap_s,
       CASE WHEN number IS NOT NULL THEN s = min(s) OVER (PARTITION BY number, country) END AS new_country,
       CASE WHEN ID IS NOT NULL THEN count(*) OVER (PARTITION BY ID ORDER BY s RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS terminal_lines_1h
FROM timed
