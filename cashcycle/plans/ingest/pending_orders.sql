SELECT
    id AS sales_order_id,
    EXISTS (SELECT 1 FROM opportunities WHERE sap_so_num = id) AS in_crm,
    EXISTS (SELECT 1 FROM order_screens s WHERE s.sales_order_id = id) AS was_captured
FROM (
    (SELECT sap_so_num AS id FROM opportunities UNION SELECT sales_order_id FROM order_screens)
    EXCEPT SELECT sales_order_id FROM order_headers
    EXCEPT SELECT sales_order_id FROM sales_orders
    EXCEPT SELECT sales_order_id FROM ${order_header_clean} WHERE status = 'missing'
)
WHERE id <> ''
