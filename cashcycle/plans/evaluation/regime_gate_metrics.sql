WITH verdicts AS (
    SELECT sales_order_id, invoice_num, regime AS actual,
        CASE
            WHEN p_fast >= p_medium AND p_fast >= p_long THEN 'fast'
            WHEN p_long >= p_medium THEN 'long'
            ELSE 'medium'
        END AS favoured
    FROM ${clearing_errors}
    WHERE model = 'baseline'
),
cells AS (
    SELECT temperature, unnest(['fast', 'medium', 'long']) AS regime, 'three_regime' AS mixture
    FROM (SELECT unnest([1.0, 0.8, 0.6, 0.5]) AS temperature)
)
SELECT
    temperature,
    regime,
    count(*) FILTER (actual = regime) AS n_actual,
    count(*) FILTER (favoured = regime) AS n_predicted,
    coalesce(avg((actual = regime)::INT) FILTER (favoured = regime), 0) AS class_precision,
    coalesce(avg((favoured = regime)::INT) FILTER (actual = regime), 0) AS class_recall,
    coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0)
        AS class_f1,
    avg(probability) AS mean_probability,
    avg(weight) AS mean_weight
FROM cells
LEFT JOIN ${expert_weights} USING (temperature, regime, mixture)
LEFT JOIN verdicts USING (sales_order_id, invoice_num)
GROUP BY temperature, regime
