WITH verdicts AS (
    SELECT *, actual_days_to_clear <= 7 AS is_fast, gate_fast >= 0.5 AS says_fast
    FROM clearing_holdout
),
pairs AS (
    SELECT avg((sign(f.gate_fast - o.gate_fast) + 1) / 2) AS share_won
    FROM verdicts f, verdicts o
    WHERE f.is_fast AND NOT o.is_fast
)
SELECT
    temperature,
    count(is_fast) AS n_rows,
    count(*) FILTER (is_fast) AS n_fast,
    coalesce(avg(is_fast::INT) FILTER (says_fast), 0) AS fast_precision,
    coalesce(avg(says_fast::INT) FILTER (is_fast), 0) AS fast_recall,
    coalesce(2 * fast_precision * fast_recall / nullif(fast_precision + fast_recall, 0), 0)
        AS fast_f1,
    (SELECT share_won FROM pairs) AS roc_auc,
    avg(gate_fast) AS mean_probability,
    median(gate_fast) AS median_probability,
    avg(weight) AS mean_weight,
    median(weight) AS median_weight
FROM (SELECT unnest([1.0, 0.8, 0.6, 0.5]) AS temperature, 'fast' AS regime, 'two_stage' AS mixture)
LEFT JOIN ${expert_weights} USING (temperature, regime, mixture)
LEFT JOIN verdicts USING (sales_order_id, invoice_num)
GROUP BY temperature
