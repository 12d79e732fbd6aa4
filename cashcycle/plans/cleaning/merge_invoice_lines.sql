SELECT
    sales_order_id,
    invoice_num,
    any_value(invoice_type ORDER BY file_name, line_no) AS invoice_type,
    any_value(invoice_date ORDER BY file_name, line_no) AS invoice_date,
    sum(amount)::DECIMAL(18, 2) AS amount,
    any_value(clearing_date ORDER BY file_name, line_no) AS clearing_date,
    count(*) AS n_lines
FROM ${typed_lines}
WHERE invoice_num IS NOT NULL AND amount IS NOT NULL
GROUP BY sales_order_id, invoice_num
