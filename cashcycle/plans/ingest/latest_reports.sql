-- The reports that no later export of the same list replaces.
SELECT max(report_id) AS report_id
FROM erp_reports
GROUP BY report_kind, sales_order_id, lookup_key, if(report_kind = 'po_history', item_no, NULL)
