WITH RECURSIVE links AS (
    SELECT DISTINCT a.sales_order_id AS here, b.sales_order_id AS there
    FROM invoices a JOIN invoices b USING (invoice_num)
),
reached AS (
    SELECT here, there FROM links
    UNION
    SELECT r.here, l.there FROM reached r JOIN links l ON l.here = r.there
),
members AS (SELECT here AS sales_order_id, min(there) AS group_id FROM reached GROUP BY here),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT sales_order_id) AS n_orders,
        count(DISTINCT invoice_num) AS n_invoice_numbers
    FROM members JOIN invoices USING (sales_order_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
