-- Each saved invoice once per saved model, with its error and the groups of its actual delay.
SELECT *,
    substr(saved_as, 6) AS model,
    predicted - actual_days_to_clear AS e,
    if(actual_days_to_clear <= 7, 'fast', 'regular') AS speed,
    CASE
        WHEN actual_days_to_clear <= 7 THEN 'fast'
        WHEN actual_days_to_clear <= 45 THEN 'medium'
        ELSE 'long'
    END AS regime,
    CASE
        WHEN actual_days_to_clear = 0 THEN 'same_day'
        WHEN actual_days_to_clear <= 7 THEN '1_7_days'
        WHEN actual_days_to_clear <= 15 THEN '8_15_days'
        WHEN actual_days_to_clear <= 30 THEN '16_30_days'
        WHEN actual_days_to_clear <= 45 THEN '31_45_days'
        WHEN actual_days_to_clear <= 60 THEN '46_60_days'
        WHEN actual_days_to_clear <= 90 THEN '61_90_days'
        WHEN actual_days_to_clear <= 120 THEN '91_120_days'
        ELSE 'gt_120_days'
    END AS bucket
FROM clearing_holdout UNPIVOT (
    predicted FOR saved_as IN (
        pred_baseline, pred_trees_raw, pred_trees_log, pred_boosting_log, pred_no_history
    )
)
