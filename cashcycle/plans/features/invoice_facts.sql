-- Each invoice with its order's keys and the metrics that histories are kept of.
SELECT
    i.*,
    o.client_number,
    o.terms_of_payment,
    coalesce(o.client_number, '__MISSING__') AS client_key,
    coalesce(o.terms_of_payment, '__MISSING__') AS terms_key,
    i.clearing_date - i.invoice_date AS delay,
    d.days_late AS lateness,
    d.due_date - i.invoice_date AS term,
    d.so_to_invoice AS lead_days,
    c.is_sales,
    c.company_signed AS cash,
    o.amount AS order_amount,
    o.expected_revenue AS order_revenue,
    (i.clearing_date IS NOT NULL)::INT AS cleared
FROM invoices i
JOIN ${payment_due_dates} d USING (sales_order_id, invoice_num)
JOIN ${invoice_cash_semantics} c USING (sales_order_id, invoice_num)
LEFT JOIN sales_orders o USING (sales_order_id)
