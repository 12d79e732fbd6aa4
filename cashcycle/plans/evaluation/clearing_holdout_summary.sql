SELECT
    model,
    count(*) AS n_rows,
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    avg(e) AS bias,
    min(invoice_date) AS first_invoice_date,
    max(invoice_date) AS last_invoice_date,
    avg((regime = 'fast')::INT) AS fast_row_share,
    sum(share * (regime = 'fast')::INT) AS fast_error_share,
    avg((regime = 'medium')::INT) AS medium_row_share,
    sum(share * (regime = 'medium')::INT) AS medium_error_share,
    avg((regime = 'long')::INT) AS long_row_share,
    sum(share * (regime = 'long')::INT) AS long_error_share,
    sum(share * (e > 0)::INT) AS too_late_error_share,
    sum(share * (e < 0)::INT) AS too_early_error_share,
    median(abs(e)) AS median_ae
FROM (SELECT *, e * e / nullif(sum(e * e) OVER (), 0) AS share FROM ${best_model_errors})
GROUP BY model
