WITH files AS (
    SELECT
        file_path,
        nullif(regexp_extract(file_path, '^so-([^/]+)/', 1), '') AS sales_order_id,
        file_path[len(sales_order_id) + 5:] AS file_name,
        CASE
            WHEN file_name = 'so_info.csv' THEN 'header'
            WHEN file_name LIKE 'sales\_invoices/%-raw.csv' ESCAPE '\' THEN 'sales'
            WHEN file_name LIKE 'purchase\_orders/%-raw.csv' ESCAPE '\' THEN 'purchase'
            ELSE 'other'
        END AS kind,
        strlen(file_text) AS n_bytes,
        [regexp_replace(line, '\r$', '') FOR line IN string_split(file_text, chr(10))] AS lines,
        [len(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),')) FOR line IN lines] AS widths
    FROM order_files
),
counted AS (
    SELECT *,
        [
            widths[n] = widths[1] AND len(string_split(lines[n], '"')) % 2 = 1
            FOR n IN range(2, len(lines) + 1) IF lines[n] <> '' AND kind <> 'other'
        ] AS verdicts,
        len([kept FOR kept IN verdicts IF kept]) AS n_lines,
        len(verdicts) - n_lines AS n_rejected
    FROM files
)
SELECT
    file_path,
    sales_order_id,
    kind,
    n_bytes,
    n_lines,
    n_rejected,
    CASE
        WHEN kind = 'other' THEN 'ignored'
        WHEN len(verdicts) = 0 THEN 'empty'
        WHEN n_lines = 0 THEN 'rejected'
        WHEN n_rejected > 0 THEN 'partial'
        ELSE 'loaded'
    END AS status,
    NOT bool_or(
        starts_with(file_name, 'sales_invoices/') OR starts_with(file_name, 'purchase_orders/')
    ) OVER (PARTITION BY sales_order_id) AS order_is_empty
FROM counted
