SELECT
    sales_order_id,
    invoice_num,
    terms_of_payment,
    terms_days,
    invoice_date + terms_days AS due_date,
    (clearing_date - due_date)::INT AS days_late,
    clearing_date > due_date AS is_late,
    (invoice_date - so_date)::INT AS so_to_invoice,
    (clearing_date - so_date)::INT AS so_to_clearing,
    (invoice_date - created_date)::INT AS created_to_invoice,
    (clearing_date - created_date)::INT AS created_to_clearing,
    (clearing_date - invoice_date)::INT AS invoice_to_clearing
FROM invoices
LEFT JOIN sales_orders USING (sales_order_id)
LEFT JOIN ${payment_terms} USING (sales_order_id)
