SELECT
    sales_order_id,
    invoice_num,
    split,
    greatest(-min(days_to_invoice) FILTER (split = 'train') OVER (), 0) AS day_shift,
    ln(1 + greatest(days_to_invoice + day_shift, 0)) AS shifted_log,
    sign(days_to_invoice) * ln(1 + abs(days_to_invoice)) AS signed_log,
    ln(1 + amount_abs::DOUBLE) AS log_amount,
    ln(1 + amount_ratio) AS log_ratio,
    coalesce(reference_crm_erp, median(reference_crm_erp) FILTER (split = 'train') OVER ())
        AS ratio_scale
FROM ${invoice_training_table} JOIN ${order_value_features} USING (sales_order_id)
WHERE feature_set = 'crm_erp' AND is_trainable
