WITH ranked AS (
    SELECT 'clearing' AS forecast, regime, e * e AS squared, sum(e * e) OVER () AS total,
        row_number() OVER (ORDER BY abs(e) DESC, sales_order_id, invoice_num) AS nth,
        [1, 2, 5, 10, 20, 50] AS sizes
    FROM ${clearing_errors}
    WHERE model = 'trees_log'
    UNION ALL
    SELECT 'schedule_' || feature_set, date_regime, d * d, sum(d * d) OVER its_set,
        row_number() OVER (its_set ORDER BY abs(d) DESC, sales_order_id, invoice_sequence),
        [5, 10, 20, 50]
    FROM ${schedule_errors}
    WINDOW its_set AS (PARTITION BY feature_set)
)
SELECT
    forecast,
    top_n,
    regime,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER its_top AS regime_share,
    sum(sum(squared)) OVER its_top / nullif(max(total), 0) AS top_error_share
FROM (SELECT *, unnest(sizes) AS top_n FROM ranked)
WHERE nth <= top_n
GROUP BY forecast, top_n, regime
WINDOW its_top AS (PARTITION BY forecast, top_n)
