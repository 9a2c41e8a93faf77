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
),
kinds AS (
    SELECT line_id, log_file,
           coalesce(reason IN ('Card accepted', 'False Card', 'Forbidden Country'), false) AS valid,
           coalesce(date = 'date' AND ID = 'ID' AND country = 'country' AND name = 'name'
                    AND number = 'number' AND CVC = 'CVC' AND expire = 'expire'
                    AND IsLegit = 'IsLegit' AND reason = 'reason', false) AS header
    FROM verdict_log
)
SELECT k.log_file,
       count(*) AS n_lines,
       count(*) FILTER (WHERE NOT k.valid AND k.header) AS n_headers,
       count(*) FILTER (WHERE NOT k.valid AND NOT k.header) AS n_malformed,
       min(e.day) AS min_day,
       max(e.day) AS max_day
FROM kinds k LEFT JOIN enriched e ON e.line_id = k.line_id
GROUP BY k.log_file
