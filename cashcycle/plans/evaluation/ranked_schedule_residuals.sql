SELECT
    feature_set,
    sales_order_id,
    invoice_sequence,
    d AS error_days,
    a AS amount_error,
    hit = 1 AS type_is_correct,
    date_regime AS regime,
    amount_regime,
    row_number() OVER worst_first AS error_rank,
    sum(d * d) OVER worst_first / nullif(sum(d * d) OVER (PARTITION BY feature_set), 0)
        AS cumulative_share
FROM ${schedule_errors}
WINDOW worst_first AS (
    PARTITION BY feature_set ORDER BY abs(d) DESC, sales_order_id, invoice_sequence
)
