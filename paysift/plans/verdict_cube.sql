WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
                   THEN CAST(try_strptime(date, '%Y/%m/%d %H:%M:%S') AS DATE) END AS day
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country')
),
counted AS (
    SELECT day, country, ID, reason,
           grouping(day) AS g_day, grouping(country) AS g_country, grouping(ID) AS g_id, grouping(reason) AS g_reason,
           count(*) AS n, count(*) FILTER (WHERE lower(IsLegit) = 'false') AS n_rejected
    FROM lines WHERE day IS NOT NULL
    GROUP BY CUBE (day, country, ID, reason)
)
SELECT concat_ws(',', CASE WHEN g_day = 0 THEN 'day' END, CASE WHEN g_country = 0 THEN 'country' END,
                 CASE WHEN g_id = 0 THEN 'ID' END, CASE WHEN g_reason = 0 THEN 'reason' END) AS level,
       day, country, ID, reason, n, n_rejected
FROM counted WHERE n >= 20
