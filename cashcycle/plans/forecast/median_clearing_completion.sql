WITH baseline AS (
    SELECT median(delay_days::DOUBLE) AS median_days
    FROM ${clearing_temporal_split}
    WHERE split = 'train'
)
SELECT
    sales_order_id,
    invoice_num,
    invoice_date,
    coalesce(i.clearing_date, invoice_date + round_even(median_days, 0)::INT) AS clearing_date,
    i.clearing_date IS NULL AND invoice_date IS NOT NULL AND median_days IS NOT NULL
        AS was_forecast,
    median_days
FROM invoices i, baseline
