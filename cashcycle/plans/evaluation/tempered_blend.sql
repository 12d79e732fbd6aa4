SELECT
    sales_order_id,
    invoice_num,
    mixture,
    temperature,
    max(weight) FILTER (regime = 'fast') AS fast_weight,
    sum(weight * predicted) AS predicted_days
FROM ${expert_weights}
GROUP BY ALL
