SELECT line_id, log_file,
       CASE WHEN coalesce(date = 'date' AND ID = 'ID' AND country = 'country' AND name = 'name'
                          AND number = 'number' AND CVC = 'CVC' AND expire = 'expire'
                          AND IsLegit = 'IsLegit' AND reason = 'reason', false)
            THEN 'header' ELSE 'malformed' END AS kind
FROM verdict_log
WHERE NOT coalesce(reason IN ('Card accepted', 'False Card', 'Forbidden Country'), false)
