WITH parsed AS (
    SELECT number, CVC, IsLegit,
           CASE WHEN regexp_full_match(date, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y/%m/%d %H:%M:%S') END AS ts
    FROM verdict_log
    WHERE reason IN ('Card accepted', 'False Card', 'Forbidden Country') AND number IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY number ORDER BY ts) <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
    FROM parsed WHERE ts IS NOT NULL
),
runs AS (
    SELECT *, sum(begins) OVER (PARTITION BY number ORDER BY ts) AS run FROM marked
)
SELECT number, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_lines,
       count(*) FILTER (WHERE lower(IsLegit) = 'false') AS n_rejected,
       count(DISTINCT CVC) AS n_codes,
       min(ts) FILTER (WHERE lower(IsLegit) = 'true') AS accepted_ts
FROM runs GROUP BY number, run HAVING count(DISTINCT CVC) >= 3
