WITH counts AS (
    SELECT
        feature_set,
        count(*) AS n_orders,
        avg(abs(predicted_invoice_count_raw - target_invoice_count)) AS count_mae,
        sqrt(avg(pow(predicted_invoice_count_raw - target_invoice_count, 2))) AS count_rmse,
        avg((predicted_count = target_invoice_count)::INT) AS exact_accuracy,
        avg((abs(predicted_count - target_invoice_count) <= 1)::INT) AS within_one_accuracy
    FROM ${predicted_counts}
    GROUP BY feature_set
),
attributes AS (
    SELECT
        feature_set,
        count(*) AS n_invoices,
        avg(abs(d)) AS date_mae,
        median(abs(d)) AS date_median_ae,
        sqrt(avg(d * d)) AS date_rmse,
        1 - avg(d * d) / nullif(var_pop(target_days_to_invoice), 0) AS date_r2,
        avg(abs(a)) AS amount_mae,
        median(abs(a)) AS amount_median_ae,
        sqrt(avg(a * a)) AS amount_rmse,
        1 - avg(a * a) / nullif(var_pop(target_amount_abs), 0) AS amount_r2,
        avg(hit) AS type_accuracy
    FROM ${schedule_errors}
    GROUP BY feature_set
),
types AS (
    SELECT feature_set, max(weighted_f1) AS type_weighted_f1
    FROM ${invoice_type_metrics}
    GROUP BY feature_set
)
SELECT * REPLACE (coalesce(n_orders, 0) AS n_orders, coalesce(n_invoices, 0) AS n_invoices)
FROM counts FULL JOIN (SELECT * FROM attributes JOIN types USING (feature_set)) USING (feature_set)
