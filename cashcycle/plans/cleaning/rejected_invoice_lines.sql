SELECT DISTINCT
    l.* EXCLUDE (supplier_num, reference, captured_at),
    if(t.invoice_num IS NULL, 'no_document_number', 'unreadable_amount') AS reason
FROM invoice_lines l JOIN ${typed_lines} t USING (sales_order_id, file_name, line_no)
WHERE t.invoice_num IS NULL OR t.amount IS NULL
