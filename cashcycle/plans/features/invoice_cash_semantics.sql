SELECT
    sales_order_id,
    invoice_num,
    CASE WHEN lower(trim(invoice_type, E' \t\r\n')) NOT IN ('nan', 'nat', 'none', 'null') THEN
        nullif(trim(regexp_replace(lower(invoice_type), '[^a-z0-9]+', '_', 'g'), '_'), '')
    END AS type_clean,
    coalesce(type_clean = 'po_invoice', false) AS is_purchase,
    coalesce(type_clean IN (
        'final_invoice', 'partial_invoice', 'down_payment_invoice',
        'down_payment_invoice_recification', 'cancelled_invoice', 'cancelled_partial_invoice'
    ), false) AS is_sales,
    type_clean = 'final_invoice' AS is_final,
    coalesce(contains(type_clean, 'down_payment'), false) AS is_down_payment,
    coalesce(contains(type_clean, 'partial'), false) AS is_partial,
    coalesce(contains(type_clean, 'cancelled'), false) AS is_cancelled,
    coalesce(regexp_matches(type_clean, 'rect?ification'), false) AS is_rectification,
    abs(amount) AS amount_abs,
    amount < 0 AS is_credit,
    CASE WHEN is_sales THEN 'inflow' WHEN is_purchase THEN 'outflow' END AS direction,
    CASE direction WHEN 'inflow' THEN amount WHEN 'outflow' THEN -amount END AS company_signed,
    abs(company_signed) AS company_abs
FROM invoices
