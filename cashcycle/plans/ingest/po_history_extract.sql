SELECT
    report_id,
    line_no,
    sales_order_id,
    lookup_key AS po_number,
    item_no,
    nullif(cells[list_position(labels, 'material_document')], '') AS material_document,
    nullif(cells[list_position(labels, 'document_date')], '') AS document_date,
    nullif(cells[list_position(labels, 'amount')], '') AS amount,
    count(*) OVER (PARTITION BY report_id) AS n_receipts
FROM ${report_table_lines}
WHERE report_kind = 'po_history'
    AND NOT is_header
    AND len(cells) = len(header)
    AND starts_with(upper(cells[1]), 'IR')
