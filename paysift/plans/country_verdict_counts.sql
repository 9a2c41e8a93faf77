WITH lines AS (
    SELECT line_id, log_file, date, ID, country, name, number, CVC, expire, IsLegit, reason
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country')
)
SELECT country,
       count(*) AS n_total,
       count(*) FILTER (WHERE lower(IsLegit) = 'true') AS n_accepted,
       count(*) FILTER (WHERE lower(IsLegit) = 'false') AS n_rejected,
       count(*) FILTER (WHERE reason = 'Forbidden Country') AS n_forbidden
FROM lines GROUP BY country
