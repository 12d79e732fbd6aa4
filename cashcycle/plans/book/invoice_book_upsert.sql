SELECT
    sales_order_id,
    invoice_num,
    coalesce(b.invoice_type, s.invoice_type) AS invoice_type,
    coalesce(b.invoice_date, s.invoice_date) AS invoice_date,
    coalesce(b.amount, s.amount) AS amount,
    coalesce(b.clearing_date, s.clearing_date) AS clearing_date,
    CASE
        WHEN s.amount IS NULL THEN 'inserted'
        WHEN b.amount IS NULL THEN 'kept'
        WHEN b.amount <> s.amount
            OR b.invoice_type IS NOT NULL AND b.invoice_type IS DISTINCT FROM s.invoice_type
            OR b.invoice_date IS NOT NULL AND b.invoice_date IS DISTINCT FROM s.invoice_date
            OR b.clearing_date IS NOT NULL AND b.clearing_date IS DISTINCT FROM s.clearing_date
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM invoices s FULL JOIN ${merge_invoice_lines} b USING (sales_order_id, invoice_num)
