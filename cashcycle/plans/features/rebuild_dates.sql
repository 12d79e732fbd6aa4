WITH header_texts AS (
    SELECT sales_order_id AS record_id, date_field,
        regexp_extract(written, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AS dotted,
        regexp_replace(written, '[^0-9]', '', 'g') AS digits
    FROM order_headers UNPIVOT INCLUDE NULLS (written FOR date_field IN (so_date, req_deliv_date))
),
texts AS (
    SELECT record_id, date_field,
        CASE
            WHEN dotted <> '' THEN dotted
            WHEN length(digits) >= 6 THEN digits[1:2] || '.' || digits[3:4] || '.' || digits[5:]
        END AS written
    FROM header_texts
    UNION ALL
    SELECT row_no::VARCHAR, date_field, written
    FROM opportunities UNPIVOT INCLUDE NULLS (
        written FOR date_field IN (created_date, close_date, bid_submission_date, bid_validity)
    )
),
readings AS (
    SELECT *,
        string_split_regex(
            regexp_extract(
                if(date_field LIKE 'bid%', NULL, written), '[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{2,4}'
            ),
            '[./]'
        ) AS parts,
        try_cast(parts[1] AS INT) AS date_day,
        try_cast(parts[2] AS INT) AS date_month,
        try_cast(parts[3] AS INT) AS date_year,
        if(
            date_year BETWEEN 1900 AND 2100,
            try_cast(concat_ws('-', date_year, date_month, date_day) AS DATE),
            NULL
        ) AS from_parts,
        trim(written, E' \t\r\n') AS t,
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
        if(year(any_date) BETWEEN 1900 AND 2100, any_date, NULL) AS from_text
    FROM texts
)
SELECT record_id, date_field, date_day, date_month, date_year,
    coalesce(from_parts, from_text) AS rebuilt_date,
    CASE
        WHEN from_parts IS NOT NULL THEN 'parts'
        WHEN from_text IS NOT NULL THEN 'text'
        ELSE 'none'
    END AS origin
FROM readings
