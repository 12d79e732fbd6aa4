SELECT
    sales_order_id,
    invoice_num,
    count(*) AS n_lines,
    min(invoice_date) AS min_invoice_date,
    max(invoice_date) AS max_invoice_date,
    min(clearing_date) AS min_clearing_date,
    max(clearing_date) AS max_clearing_date
FROM ${typed_lines}
WHERE invoice_num IS NOT NULL
GROUP BY sales_order_id, invoice_num
HAVING count(DISTINCT invoice_date) > 1 OR count(DISTINCT clearing_date) > 1
