WITH lines AS (
    SELECT line_id, log_file, date, ID, country, name, number, CVC, expire, IsLegit, reason
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country')
),
counts AS (
    SELECT number, count(*) AS n_rejected FROM lines
    WHERE lower(IsLegit) = 'false' GROUP BY number
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n_rejected DESC, number ASC NULLS LAST) AS INTEGER) AS rank,
           number, n_rejected
    FROM counts
)
SELECT rank, number, n_rejected FROM ranked WHERE rank <= 20
