WITH statuses AS (
    SELECT sales_order_id,
        CASE
            WHEN sales_order_id IN (SELECT sales_order_id FROM order_headers)
                OR sales_order_id IN (SELECT sales_order_id FROM sales_orders)
            THEN 'already_loaded'
            ELSE status
        END AS status
    FROM ${order_header_clean}
),
written AS (
    SELECT sales_order_id, 'document' AS kind, NULL AS clearing_date FROM ${document_flow_extract}
    UNION ALL
    SELECT sales_order_id, 'sales', clearing_date FROM ${sales_lines_with_clearing}
    UNION ALL
    SELECT sales_order_id, 'purchase', clearing_date FROM ${purchase_lines_with_clearing}
)
SELECT
    s.sales_order_id,
    s.status,
    count(*) FILTER (kind = 'document') AS n_documents,
    count(*) FILTER (kind = 'sales') AS n_sales_lines,
    count(*) FILTER (kind = 'purchase') AS n_purchase_lines,
    count(clearing_date) AS n_cleared_lines
FROM statuses s
LEFT JOIN written w ON w.sales_order_id = s.sales_order_id AND s.status = 'accepted'
GROUP BY ALL
