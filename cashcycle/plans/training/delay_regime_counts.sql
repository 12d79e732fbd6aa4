SELECT
    split,
    regime,
    count(invoice_num) AS n_rows,
    min(invoice_date) AS first_invoice_date,
    max(invoice_date) AS last_invoice_date
FROM (
    SELECT split, unnest(['fast', 'medium', 'long']) AS regime
    FROM (SELECT unnest(['train', 'test']) AS split)
)
LEFT JOIN ${clearing_temporal_split} USING (split, regime)
GROUP BY split, regime
