SELECT
    dimension,
    group_value,
    model,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS row_share,
    avg(abs(e)) AS mae,
    median(abs(e)) AS median_ae,
    sqrt(avg(e * e)) AS rmse,
    avg(e) AS bias,
    sum(e * e) / nullif(sum(sum(e * e)) OVER (PARTITION BY dimension), 0) AS error_share
FROM (SELECT *, 'all' AS "all" FROM ${best_model_errors})
UNPIVOT (group_value FOR dimension IN ("all", speed, regime, bucket))
GROUP BY dimension, group_value, model
