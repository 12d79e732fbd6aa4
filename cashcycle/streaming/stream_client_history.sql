SELECT
    client_key,
    count(*) AS n_rows,
    max(invoice_date) AS last_invoice_date,
    sum(abs(amount))::DECIMAL(28, 2) AS abs_amount,
    count(delay) AS delay_count,
    avg(delay) AS delay_mean,
    stddev_samp(delay) AS delay_std,
    avg(cleared) AS cleared_rate
FROM ${invoice_facts}
WHERE invoice_date IS NOT NULL
GROUP BY client_key
