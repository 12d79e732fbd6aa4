WITH latest AS ${latest_reports},
paid AS (
    SELECT * FROM ${clearing_report_extract} JOIN latest USING (report_id)
    WHERE report_kind = 'customer_items'
)
SELECT
    b.sales_order_id, d.doc_number, b.line_no, d.doc_type, b.doc_no, b.amount, b.doc_date,
    p.clearing_date
FROM ${billing_report_extract} b
JOIN latest USING (report_id)
JOIN ${document_flow_extract} d
    ON d.sales_order_id = b.sales_order_id AND d.doc_number = b.lookup_key AND d.route = 'sales'
LEFT JOIN paid p ON p.sales_order_id = b.sales_order_id AND p.lookup_key = b.lookup_key
