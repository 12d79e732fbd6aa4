-- Every table line of every report, with the cells and labels of the header in force.
WITH split AS (
    SELECT DISTINCT report_id, report_kind, sales_order_id, lookup_key, item_no,
        string_split(report_text, chr(10)) AS lines
    FROM erp_reports
),
numbered AS (
    SELECT * EXCLUDE (lines),
        generate_subscripts(lines, 1)::INT AS line_no,
        trim(unnest(lines), E' \t\r\n') AS line
    FROM split
),
celled AS (
    SELECT *,
        list_transform(string_split(trim(line, '|'), '|'), lambda c: trim(c, E' \t\r\n')) AS cells
    FROM numbered
    WHERE starts_with(line, '|')
),
marked AS (
    SELECT *,
        list_has_all(cells, CASE report_kind
            WHEN 'billing' THEN ['Doc.no.']
            WHEN 'po_history' THEN ['Material Document', 'Trans./event type']
            WHEN 'customer_items' THEN ['Clearing']
            ELSE ['Clearing', 'Profit Ctr']
        END) AS is_header
    FROM celled
),
headers AS (
    SELECT report_id, line_no, cells AS header,
        list_transform(
            cells, lambda c: trim(regexp_replace(lower(c), '[^a-z0-9]+', '_', 'g'), '_')
        ) AS labels
    FROM marked
    WHERE is_header
)
SELECT m.*, h.header, h.labels
FROM marked m JOIN headers h ON h.report_id = m.report_id AND h.line_no <= m.line_no
QUALIFY h.line_no = max(h.line_no) OVER (PARTITION BY m.report_id, m.line_no)
