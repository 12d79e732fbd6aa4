-- Every date text of the lines and headers, with the date that it stands for.
WITH texts AS (
    SELECT unnest([doc_date, clearing_date]) AS written FROM invoice_lines
    UNION
    SELECT unnest([so_date, req_deliv_date]) FROM order_headers
),
dated AS (
    SELECT
        written,
        regexp_extract(written, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AS dotted,
        regexp_replace(if(dotted = '', written, dotted), '[^0-9]', '', 'g') AS digits,
        CASE length(digits) WHEN 8 THEN digits[5:8] WHEN 6 THEN '20' || digits[5:6] END AS yyyy
    FROM texts
)
SELECT written, try_cast(yyyy || '-' || digits[3:4] || '-' || digits[1:2] AS DATE) AS repaired
FROM dated
WHERE yyyy BETWEEN '1900' AND '2100'
