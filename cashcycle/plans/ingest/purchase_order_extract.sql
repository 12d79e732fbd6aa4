SELECT DISTINCT
    report_id,
    sales_order_id,
    lookup_key AS po_number,
    CASE
        WHEN report_text IS NULL OR lookup_key = '' THEN 0
        ELSE greatest(len(string_split(report_text, lookup_key)) - 2, 0)
    END::INT AS n_items,
    nullif(regexp_extract(supplier_text, '[0-9]{6,}'), '') AS supplier_num
FROM erp_reports
WHERE report_kind = 'po_items'
