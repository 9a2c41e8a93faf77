WITH lines AS (
    SELECT line_id, log_file, date, ID, country, name, number, CVC, expire, IsLegit, reason
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country')
)
SELECT line_id,
       CAST(json_object('date', date, 'ID', ID, 'country', country, 'name', name,
                        'number', number, 'CVC', CVC, 'expire', expire) AS VARCHAR) AS value
FROM lines
