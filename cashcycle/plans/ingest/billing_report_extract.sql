SELECT
    report_id,
    line_no,
    sales_order_id,
    lookup_key,
    nullif(cells[list_position(labels, 'doc_no')], '') AS doc_no,
    nullif(cells[list_position(labels, 'ref_value')], '') AS amount,
    nullif(cells[list_position(labels, 'on')], '') AS doc_date
FROM ${report_table_lines}
WHERE report_kind = 'billing' AND NOT is_header AND len(cells) = len(header)
