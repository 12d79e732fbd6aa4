-- The saved count predictions with their whole number of invoices.
SELECT *,
    round_even(least(greatest(predicted_invoice_count_raw, 0), 8), 0)::INT AS predicted_count
FROM count_holdout
