SELECT
    feature_set,
    sales_order_id,
    nth::INT AS invoice_sequence,
    predicted_count,
    ln(1 + nth) AS sequence_log,
    ln(1 + predicted_count) AS count_log,
    ['1', '2', '3-4', '3-4', '5-8', '5-8', '5-8', '5-8'][nth] AS sequence_bucket,
    nth / predicted_count AS sequence_fraction,
    (predicted_count - nth)::INT AS n_remaining,
    nth = 1 AS is_first,
    nth = predicted_count AS is_last
FROM ${predicted_counts} JOIN range(1, 9) positions(nth) ON nth <= predicted_count
