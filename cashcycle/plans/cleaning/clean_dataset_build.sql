WITH everything AS (
    SELECT
        i.* EXCLUDE (n_lines), c.client_number, h.so_date, h.req_deliv_date, h.net_value,
        c.account_name, d.created_date
    FROM ${merge_invoice_lines} i
    JOIN ${order_header_repair} h ON h.sales_order_id = i.sales_order_id
    JOIN ${order_crm_join} c ON c.sales_order_id = i.sales_order_id
    LEFT JOIN ${crm_dates_parse} d ON d.row_no = c.crm_row_no
)
SELECT 'full' AS variant, * FROM everything
UNION ALL
SELECT 'clearing', * FROM everything WHERE clearing_date IS NOT NULL
UNION ALL
SELECT 'complete', * FROM everything
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM everything WHERE clearing_date IS NULL)
