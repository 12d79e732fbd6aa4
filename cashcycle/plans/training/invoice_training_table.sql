SELECT
    s.feature_set,
    sales_order_id,
    invoice_num,
    s.split,
    p.invoice_sequence,
    c.type_clean AS invoice_type,
    (i.invoice_date - s.reference_date)::INT AS days_to_invoice,
    c.amount_abs,
    sign(i.amount)::INT AS amount_sign,
    c.amount_abs::DOUBLE / if(s.feature_set = 'crm_erp', v.reference_crm_erp, v.reference_crm_only)
        AS amount_ratio,
    days_to_invoice IS NOT NULL AND c.type_clean IS NOT NULL AS is_trainable
FROM invoices i
JOIN ${invoice_position_in_order} p USING (sales_order_id, invoice_num)
JOIN ${invoice_cash_semantics} c USING (sales_order_id, invoice_num)
JOIN ${order_temporal_split} s USING (sales_order_id)
JOIN ${order_value_features} v USING (sales_order_id)
