WITH latest AS ${latest_reports},
readings AS (
    SELECT report_id, generate_subscripts(receipt_reads, 1) AS nth, unnest(receipt_reads) AS reading
    FROM erp_reports
),
vendor_references AS (
    SELECT
        report_id,
        regexp_extract(reading.material_text, '[0-9]{6,}') AS material_document,
        arg_min(trim(reading.reference, E' \t\r\n'), nth) AS reference
    FROM readings
    WHERE trim(reading.reference, E' \t\r\n') <> ''
    GROUP BY 1, 2
),
suppliers AS (SELECT * FROM ${purchase_order_extract} JOIN latest USING (report_id)),
paid AS (
    SELECT * FROM ${clearing_report_extract} JOIN latest USING (report_id)
    WHERE report_kind = 'vendor_items'
)
SELECT h.* EXCLUDE (n_receipts), r.reference, s.supplier_num, p.clearing_date
FROM ${po_history_extract} h
JOIN latest l ON l.report_id = h.report_id
JOIN ${document_flow_extract} d
    ON d.sales_order_id = h.sales_order_id AND d.doc_number = h.po_number AND d.route = 'purchasing'
JOIN vendor_references r ON r.report_id = h.report_id AND r.material_document = h.material_document
LEFT JOIN suppliers s ON s.sales_order_id = h.sales_order_id AND s.po_number = h.po_number
LEFT JOIN paid p ON p.sales_order_id = h.sales_order_id AND p.lookup_key = r.reference
