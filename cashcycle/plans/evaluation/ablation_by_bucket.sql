WITH scores AS (
    SELECT
        model,
        bucket,
        count(*) AS n_rows,
        sqrt(avg(e * e)) AS rmse,
        avg(abs(e)) AS mae,
        sum(e * e) / nullif(sum(sum(e * e)) OVER (PARTITION BY model), 0) AS share
    FROM ${clearing_errors}
    GROUP BY model, bucket
)
SELECT
    bucket AS delay_bucket,
    w.n_rows,
    w.rmse AS rmse_with, o.rmse AS rmse_without,
    w.mae AS mae_with, o.mae AS mae_without,
    w.share AS share_with, o.share AS share_without,
    o.rmse - w.rmse AS rmse_delta
FROM scores w JOIN scores o USING (bucket)
WHERE w.model = 'trees_log' AND o.model = 'no_history'
