WITH texts AS (
    SELECT row_no, field, trim(written, E' \t\r\n') AS t
    FROM opportunities UNPIVOT INCLUDE NULLS (
        written FOR field IN (created_date, close_date, bid_submission_date, bid_validity)
    )
),
parsed AS (
    SELECT *,
        regexp_replace(t, '(?s)[ T].*', '') AS head,
        string_split_regex(head, '[./-]') AS p,
        CASE
            WHEN regexp_full_match(head, '[0-9]{4}([-/][0-9]{1,2}){2}')
                THEN try_cast(concat_ws('-', p[1], p[2], p[3]) AS DATE)
            WHEN regexp_full_match(head, '([0-9]{1,2}[./-]){2}[0-9]{4}')
                THEN try_cast(concat_ws('-', p[3], p[2], p[1]) AS DATE)
            WHEN regexp_full_match(head, '([0-9]{1,2}[./-]){2}[0-9]{2}')
                THEN try_cast(concat_ws('-', '20' || p[3], p[2], p[1]) AS DATE)
            WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?')
                AND try_cast(t AS DOUBLE) BETWEEN 20000 AND 80000
                THEN DATE '1899-12-30' + p[1]::INT
        END AS any_date,
        if(year(any_date) BETWEEN 1900 AND 2100, any_date, NULL) AS found
    FROM texts
)
SELECT
    row_no,
    max(found) FILTER (field = 'created_date') AS created_date,
    max(found) FILTER (field = 'close_date') AS close_date,
    max(found) FILTER (field = 'bid_submission_date') AS bid_submission_date,
    max(found) FILTER (field = 'bid_validity') AS bid_validity,
    (count(*) FILTER (t <> '' AND found IS NULL))::INT AS n_unreadable
FROM parsed
GROUP BY row_no
