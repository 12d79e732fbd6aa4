WITH latest AS (
    SELECT
        sales_order_id,
        lookup_key AS doc_number,
        max(report_id) FILTER (report_kind = 'billing') AS billing_report_id,
        max(report_id) FILTER (report_kind = 'customer_items') AS clearing_report_id
    FROM erp_reports
    GROUP BY sales_order_id, lookup_key
)
SELECT
    l.sales_order_id, l.doc_number, l.billing_report_id, count(b.line_no) AS n_lines,
    l.clearing_report_id, c.clearing_date
FROM latest l
LEFT JOIN ${billing_report_extract} b ON b.report_id = l.billing_report_id
LEFT JOIN ${clearing_report_extract} c ON c.report_id = l.clearing_report_id
WHERE l.billing_report_id IS NOT NULL
GROUP BY ALL
