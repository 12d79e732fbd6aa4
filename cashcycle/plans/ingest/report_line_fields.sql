WITH fields AS (
    SELECT report_id, line_no, report_kind, sales_order_id,
        generate_subscripts(cells, 1)::INT AS column_position,
        unnest(labels) AS label,
        unnest(cells) AS cell
    FROM ${report_table_lines}
    WHERE NOT is_header
        AND len(cells) = len(header)
        AND (report_kind = 'billing' OR report_kind = 'po_history' AND upper(cells[1]) LIKE 'IR%')
),
repeats AS (
    SELECT *,
        row_number() OVER (PARTITION BY report_id, line_no, label ORDER BY column_position) AS nth
    FROM fields
)
SELECT
    report_id,
    line_no,
    column_position,
    report_kind,
    sales_order_id,
    if(nth = 1, label, label || '_' || nth) AS column_name,
    nullif(cell, '') AS field_value
FROM repeats
