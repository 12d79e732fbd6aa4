WITH empty_orders AS (
    SELECT sales_order_id FROM order_headers EXCEPT SELECT sales_order_id FROM invoice_lines
)
SELECT 'header' AS record_kind, sales_order_id AS record_id, sales_order_id
FROM order_headers ANTI JOIN empty_orders USING (sales_order_id)
UNION ALL
SELECT 'crm', row_no::VARCHAR, sap_so_num
FROM opportunities ANTI JOIN empty_orders ON sap_so_num = sales_order_id
