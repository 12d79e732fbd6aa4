SELECT
    feature_set,
    dimension,
    group_value,
    count(*) AS n_rows,
    avg(abs(d)) AS date_mae,
    median(abs(d)) AS date_median_ae,
    sqrt(avg(d * d)) AS date_rmse,
    sum(d * d) / nullif(sum(sum(d * d)) OVER its_dimension, 0) AS date_share,
    avg(abs(a)) AS amount_mae,
    median(abs(a)) AS amount_median_ae,
    sqrt(avg(a * a)) AS amount_rmse,
    sum(a * a) / nullif(sum(sum(a * a)) OVER its_dimension, 0) AS amount_share,
    avg(hit) AS type_accuracy
FROM (SELECT *, 'all' AS "all" FROM ${schedule_errors})
UNPIVOT (group_value FOR dimension IN ("all", date_regime, amount_regime, invoice_type))
GROUP BY feature_set, dimension, group_value
WINDOW its_dimension AS (PARTITION BY feature_set, dimension)
