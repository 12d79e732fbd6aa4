WITH cleaned AS ${clean_dataset_build},
members AS (
    SELECT variant AS stage, sales_order_id, invoice_num FROM cleaned
    UNION ALL
    SELECT unnest(['read', 'with_lines']), sales_order_id, invoice_num
    FROM cleaned WHERE variant = 'full'
    UNION ALL
    SELECT 'read', sales_order_id, NULL FROM order_headers
    UNION ALL
    SELECT 'with_lines', sales_order_id, NULL FROM ${drop_empty_orders} WHERE record_kind = 'header'
    UNION ALL
    SELECT unnest(['read', 'with_lines', 'full', 'clearing', 'complete']), NULL, NULL
)
SELECT
    stage,
    count(DISTINCT sales_order_id) AS n_orders,
    n_orders / nullif(max(n_orders) OVER (), 0) AS order_share,
    count(invoice_num) AS n_invoices,
    n_invoices / nullif(max(n_invoices) OVER (), 0) AS invoice_share
FROM members
GROUP BY stage
