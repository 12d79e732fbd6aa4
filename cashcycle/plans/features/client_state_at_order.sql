SELECT
    o.*,
    h.* EXCLUDE (client_key, invoice_date, day_rows, day_amount),
    h.invoice_date AS last_invoice_date,
    (o.so_date - h.invoice_date)::INT AS days_since_invoice
FROM (
    SELECT sales_order_id, coalesce(client_number, '__MISSING__') AS client_key, so_date
    FROM sales_orders
) o
LEFT JOIN ${client_daily_history} h ON h.client_key = o.client_key AND h.invoice_date < o.so_date
QUALIFY row_number() OVER (PARTITION BY o.sales_order_id ORDER BY h.invoice_date DESC) = 1
