SELECT
    sales_order_id,
    ln(1 + abs(net_value)) AS net_value_log,
    net_value IS NULL AS net_value_missing,
    ln(1 + abs(amount)) AS amount_log,
    amount IS NULL AS amount_missing,
    ln(1 + abs(amount_converted)) AS amount_converted_log,
    amount_converted IS NULL AS amount_converted_missing,
    ln(1 + abs(expected_revenue)) AS expected_revenue_log,
    expected_revenue IS NULL AS expected_revenue_missing,
    ln(1 + abs(expected_revenue_converted)) AS expected_revenue_converted_log,
    expected_revenue_converted IS NULL AS expected_revenue_converted_missing,
    expected_revenue / nullif(amount, 0) AS revenue_to_amount,
    expected_revenue_converted / nullif(amount_converted, 0) AS revenue_to_converted,
    net_value / nullif(amount, 0) AS net_to_amount,
    net_value / nullif(amount_converted, 0) AS net_to_converted,
    amount / nullif(net_value, 0) AS amount_to_net,
    nullif(abs(coalesce(amount, amount_converted, expected_revenue_converted, expected_revenue)), 0)
        AS reference_crm_only,
    if(net_value IS NULL, reference_crm_only, nullif(abs(net_value), 0)) AS reference_crm_erp
FROM sales_orders
