SELECT
    sales_order_id,
    invoice_num,
    (invoice_date - DATE '1970-01-01')::INT AS invoice_epoch_day,
    month(invoice_date)::INT AS invoice_month,
    quarter(invoice_date)::INT AS invoice_quarter,
    (isodow(invoice_date) - 1)::INT AS invoice_weekday,
    day(invoice_date) = 1 AS invoice_month_start,
    day(invoice_date + 1) = 1 AS invoice_month_end,
    quarter(invoice_date + 1) <> quarter(invoice_date) AS invoice_quarter_end,
    (due_date - DATE '1970-01-01')::INT AS due_epoch_day,
    month(due_date)::INT AS due_month,
    (isodow(due_date) - 1)::INT AS due_weekday,
    day(due_date + 1) = 1 AS due_month_end,
    ln(1 + company_abs::DOUBLE) AS amount_log,
    sign(company_signed)::INT AS amount_sign,
    coalesce(terms_of_payment, '__MISSING__') AS terms_category,
    CASE
        WHEN terms_days IS NOT NULL THEN terms_days
        WHEN upper(trim(terms_of_payment, E' \t\r\n'))
            IN ('32-C', '32C', '0000', '0', 'IMMEDIATE', 'CONTADO') THEN 0
    END AS effective_days,
    effective_days IS NULL AS days_missing,
    coalesce(effective_days <= 7, false) AS is_short,
    contains(terms_of_payment, '-') AS has_dash,
    nullif(regexp_extract(terms_of_payment, '[0-9]+'), '')::DOUBLE AS code_digits
FROM invoices
JOIN ${payment_due_dates} USING (sales_order_id, invoice_num)
JOIN ${invoice_cash_semantics} USING (sales_order_id, invoice_num)
