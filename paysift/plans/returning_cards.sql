-- Exact counts; the job's sketches are exact too for weeks with up to 65,536 cards together.
WITH used AS (
    SELECT DISTINCT CAST(date_trunc('week', try_strptime(date, '%Y/%m/%d %H:%M:%S')) AS DATE) AS week, number
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country') AND number IS NOT NULL
      AND regexp_full_match(date, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(date, '%Y/%m/%d %H:%M:%S') IS NOT NULL
),
weeks AS (SELECT week, count(*) AS n FROM used GROUP BY week),
returned AS (
    SELECT a.week, b.week AS later_week, count(*) AS n
    FROM used a JOIN used b ON a.number = b.number AND a.week < b.week GROUP BY ALL
)
SELECT a.week, b.week AS later_week, a.n AS n_cards, coalesce(r.n, 0) AS n_returned
FROM weeks a JOIN weeks b ON a.week < b.week
LEFT JOIN returned r ON r.week = a.week AND r.later_week = b.week
