WITH errors AS (
    SELECT model, if(model = 'baseline', 'baseline', 'single') AS kind, actual_days_to_clear AS y, e
    FROM ${clearing_errors}
    WHERE model <> 'no_history'
    UNION ALL
    SELECT mixture || '_' || temperature, 'mixture', actual_days_to_clear,
        predicted_days - actual_days_to_clear
    FROM ${tempered_blend} JOIN clearing_holdout USING (sales_order_id, invoice_num)
),
scores AS (
    SELECT
        model,
        kind,
        count(*) AS n_test,
        avg(abs(e)) AS mae,
        median(abs(e)) AS median_ae,
        sqrt(avg(e * e)) AS rmse,
        avg(e) AS bias,
        if(min(y) = max(y), NULL, 1 - sum(e * e) / (var_pop(y) * count(*))) AS r2
    FROM errors
    GROUP BY model, kind
),
best_single AS (SELECT * FROM scores WHERE kind = 'single' ORDER BY rmse, mae, model LIMIT 1),
marked AS (
    SELECT *,
        model = (SELECT model FROM best_single) AS is_best_single,
        kind <> 'baseline' AND median_ae <= (SELECT median_ae + 1 FROM best_single) AS is_eligible
    FROM scores
)
SELECT *,
    model = (SELECT model FROM marked WHERE is_eligible ORDER BY rmse, mae, model LIMIT 1)
        AS is_selected
FROM marked
