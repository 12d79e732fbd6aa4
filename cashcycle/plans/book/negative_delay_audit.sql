SELECT
    sales_order_id, invoice_num, invoice_type, invoice_date, clearing_date,
    (clearing_date - invoice_date)::INT AS delay_days
FROM invoices
WHERE clearing_date < invoice_date
