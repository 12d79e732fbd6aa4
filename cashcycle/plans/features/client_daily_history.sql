WITH facts AS ${invoice_facts}
SELECT
    d.client_key,
    d.invoice_date,
    count(*) FILTER (f.invoice_date = d.invoice_date) AS day_rows,
    (sum(f.amount) FILTER (f.invoice_date = d.invoice_date))::DECIMAL(28, 2) AS day_amount,
    count(*) AS n_rows,
    count(DISTINCT f.sales_order_id) AS n_orders,
    count(DISTINCT f.invoice_num) AS n_invoices,
    count(f.delay) AS delay_count,
    avg(f.delay) AS delay_mean,
    stddev_samp(f.delay) AS delay_std,
    avg(f.cleared) AS cleared_rate
FROM (SELECT DISTINCT client_key, invoice_date FROM facts) d
JOIN facts f ON f.client_key = d.client_key AND f.invoice_date <= d.invoice_date
GROUP BY d.client_key, d.invoice_date
