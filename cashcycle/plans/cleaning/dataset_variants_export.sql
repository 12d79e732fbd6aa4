SELECT
    variant,
    count(DISTINCT sales_order_id) AS n_orders,
    count(invoice_num) AS n_invoices,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    n_orders / nullif(max(n_orders) OVER (), 0) AS order_share,
    n_invoices / nullif(max(n_invoices) OVER (), 0) AS invoice_share
FROM (SELECT unnest(['full', 'clearing', 'complete']) AS variant)
LEFT JOIN ${variant_invoices} USING (variant)
GROUP BY variant
