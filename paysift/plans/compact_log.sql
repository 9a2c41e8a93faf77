WITH lines AS (
    SELECT line_id, log_file, date, ID, country, name, number, CVC, expire, IsLegit, reason
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country')
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y/%m/%d %H:%M:%S') END AS ts
    FROM lines
),
enriched AS (
    SELECT *, CAST(ts AS DATE) AS day, strftime(ts, '%H:%M:%S') AS time
    FROM parsed
),
dated AS (
    SELECT * FROM enriched WHERE day IS NOT NULL
)
SELECT line_id, log_file, date, ID, country, name, number, CVC, expire, IsLegit, reason, day FROM enriched
