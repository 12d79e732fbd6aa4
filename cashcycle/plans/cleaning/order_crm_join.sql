WITH matches AS (
    SELECT sap_so_num, count(*) AS n, min(row_no) AS row_no FROM opportunities GROUP BY sap_so_num
)
SELECT
    h.sales_order_id, h.client_number, coalesce(m.n, 0) AS n_matches, o.row_no AS crm_row_no,
    o.account_name, o.product_type, o.amount, o.expected_revenue, o.created_date, o.close_date
FROM order_headers h
LEFT JOIN matches m ON m.sap_so_num = h.sales_order_id
LEFT JOIN opportunities o ON o.row_no = m.row_no
