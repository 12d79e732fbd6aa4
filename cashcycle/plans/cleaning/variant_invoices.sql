-- The book's invoices, once for each variant that they belong to.
WITH ordered AS (SELECT * FROM invoices SEMI JOIN sales_orders USING (sales_order_id))
SELECT 'full' AS variant, * FROM ordered
UNION ALL
SELECT 'clearing', * FROM ordered WHERE clearing_date IS NOT NULL
UNION ALL
SELECT 'complete', * FROM ordered
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM invoices WHERE clearing_date IS NULL)
