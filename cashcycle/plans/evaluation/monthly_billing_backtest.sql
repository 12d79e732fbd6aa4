WITH billed AS (
    SELECT feature_set, true AS is_actual, invoice_type AS written, target_amount_abs AS amount,
        (invoice_date - DATE '1900-01-01')::DOUBLE AS day
    FROM schedule_holdout
    UNION ALL
    SELECT feature_set, false, predicted_invoice_type, predicted_amount_abs,
        (invoice_date - DATE '1900-01-01') - target_days_to_invoice
            + round_even(predicted_days_to_invoice, 0)
    FROM schedule_holdout
),
placed AS (
    SELECT *,
        trim(regexp_replace(lower(written), '[^a-z0-9]+', '_', 'g'), '_') AS kind,
        CASE
            WHEN kind = 'po_invoice' THEN 'purchase'
            WHEN kind IN (
                'final_invoice', 'partial_invoice', 'down_payment_invoice', 'cancelled_invoice',
                'cancelled_partial_invoice', 'down_payment_invoice_recification'
            ) THEN 'sales'
            ELSE 'other'
        END AS side,
        DATE '1900-01-01' + least(greatest(day, 0), DATE '2100-12-31' - DATE '1900-01-01')::INT
            AS on_date
    FROM billed
),
months AS (
    SELECT feature_set, side, date_trunc('month', on_date)::DATE AS billing_month,
        count(*) FILTER (is_actual) AS n_actual,
        sum(if(is_actual, amount, 0)) AS actual_amount,
        count(*) FILTER (NOT is_actual) AS n_predicted,
        sum(if(is_actual, 0, amount)) AS predicted_amount
    FROM placed
    GROUP BY ALL
)
SELECT *,
    (sum(n_predicted - n_actual) OVER so_far)::BIGINT AS running_count_gap
FROM months
WINDOW so_far AS (PARTITION BY feature_set, side ORDER BY billing_month)
