WITH candidates AS (
    SELECT report_id, line_no, cells[list_position(header, 'Clearing')] AS cleared
    FROM ${report_table_lines}
    WHERE NOT is_header
        AND NOT starts_with(cells[1], '*')
        AND (
            report_kind = 'customer_items'
            OR NOT starts_with(cells[2], '*') AND cells[list_position(header, 'Profit Ctr')] <> ''
        )
),
found AS (
    SELECT report_id, arg_min(cleared, line_no) AS clearing_date
    FROM candidates
    WHERE regexp_full_match(cleared, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
    GROUP BY report_id
)
SELECT DISTINCT report_id, report_kind, sales_order_id, lookup_key, clearing_date
FROM erp_reports LEFT JOIN found USING (report_id)
WHERE report_kind IN ('customer_items', 'vendor_items')
