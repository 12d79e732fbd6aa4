SELECT
    client_key,
    count(*) AS n_invoices,
    count(lateness) AS n_measured,
    count(*) FILTER (lateness > 0) AS n_late,
    avg((lateness > 0)::INT) AS late_share,
    avg(lateness) AS mean_days_late,
    median(lateness::DOUBLE) AS median_days_late,
    sum(if(lateness > 0, amount, 0))::DECIMAL(28, 2) AS late_amount
FROM ${invoice_facts}
WHERE is_sales
GROUP BY client_key
