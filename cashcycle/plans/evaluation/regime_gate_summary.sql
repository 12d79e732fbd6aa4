WITH verdicts AS (
    SELECT
        CASE
            WHEN actual_days_to_clear <= 7 THEN 'fast'
            WHEN actual_days_to_clear <= 45 THEN 'medium'
            ELSE 'long'
        END AS actual,
        CASE greatest(p_fast, p_medium, p_long)
            WHEN p_fast THEN 'fast'
            WHEN p_long THEN 'long'
            ELSE 'medium'
        END AS predicted
    FROM clearing_holdout
),
regimes AS (
    SELECT
        count(*) FILTER (actual = regime) AS n_actual,
        count(*) FILTER (predicted = regime) AS n_predicted,
        count(*) FILTER (actual = regime AND predicted = regime) AS n_hits
    FROM verdicts, unnest(['fast', 'medium', 'long']) AS known (regime)
    GROUP BY regime
)
SELECT
    coalesce(sum(n_actual), 0)::BIGINT AS n_rows,
    coalesce(sum(n_hits), 0)::BIGINT AS n_correct,
    sum(n_hits) / sum(n_actual) AS accuracy,
    avg(n_hits / nullif(n_actual, 0)) AS balanced_accuracy,
    avg(2 * n_hits / nullif(n_actual + n_predicted, 0)) AS macro_f1
FROM regimes
