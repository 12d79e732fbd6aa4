-- Each saved schedule row with its date and amount errors and its regimes.
SELECT *,
    predicted_days_to_invoice - target_days_to_invoice AS d,
    predicted_amount_abs - target_amount_abs AS a,
    CASE
        WHEN target_days_to_invoice <= 0 THEN 'pre_reference'
        WHEN target_days_to_invoice <= 120 THEN 'early_1_120'
        WHEN target_days_to_invoice <= 360 THEN 'standard_121_360'
        ELSE 'late_361_plus'
    END AS date_regime,
    CASE
        WHEN target_amount_abs <= 10000 THEN 'small_le_10k'
        WHEN target_amount_abs <= 50000 THEN 'medium_10k_50k'
        WHEN target_amount_abs <= 150000 THEN 'large_50k_150k'
        ELSE 'very_large_150k_plus'
    END AS amount_regime,
    (predicted_invoice_type = invoice_type)::INT AS hit
FROM schedule_holdout
