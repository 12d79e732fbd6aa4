WITH files AS (
    SELECT
        side,
        count(stated_clearing) < count(*) AS no_clearing,
        count(*) FILTER (stated_clearing < invoice_date) > 0 AS early_clearing
    FROM ${typed_lines}
    GROUP BY side, sales_order_id, file_name
),
headers AS ${order_header_repair},
checks (subject, problem, affected) AS (
    SELECT side, 'no_clearing', no_clearing FROM files
    UNION ALL SELECT side, 'early_clearing', early_clearing FROM files
    UNION ALL SELECT side, 'either', no_clearing OR early_clearing FROM files
    UNION ALL SELECT 'header', 'no_order_date', so_date IS NULL FROM headers
    UNION ALL SELECT 'header', 'no_delivery_date', req_deliv_date IS NULL FROM headers
    UNION ALL SELECT 'header', unnest(['no_order_date', 'no_delivery_date']), NULL
    UNION ALL SELECT 'sales', unnest(['no_clearing', 'early_clearing', 'either']), NULL
    UNION ALL SELECT 'purchase', unnest(['no_clearing', 'early_clearing', 'either']), NULL
)
SELECT
    subject,
    problem,
    count(affected) AS n_items,
    count(*) FILTER (affected) AS n_affected,
    avg(affected::INT) AS affected_share
FROM checks
GROUP BY subject, problem
