WITH filled AS (
    SELECT count(so_date) > 0 AS so, count(created_date) > 0 AS created,
        count(close_date) > 0 AS closed
    FROM sales_orders
),
dated AS (
    SELECT 'crm_only' AS feature_set, sales_order_id,
        CASE WHEN created THEN created_date WHEN closed THEN close_date ELSE so_date END
            AS reference_date
    FROM sales_orders, filled
    UNION ALL
    SELECT 'crm_erp', sales_order_id,
        CASE WHEN so THEN so_date WHEN created THEN created_date ELSE close_date END
    FROM sales_orders, filled
)
SELECT *,
    if(
        row_number() OVER (its_set ORDER BY reference_date DESC NULLS LAST, sales_order_id DESC)
            <= (count(*) OVER its_set + 4) // 5,
        'test',
        'train'
    ) AS split,
    (SELECT count(*) FROM invoices i WHERE i.sales_order_id = d.sales_order_id) AS n_invoices
FROM dated d
WINDOW its_set AS (PARTITION BY feature_set)
