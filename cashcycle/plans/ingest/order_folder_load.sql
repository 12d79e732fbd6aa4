WITH files AS (
    SELECT
        regexp_extract(file_path, '^so-([^/]+)/', 1) AS sales_order_id,
        regexp_replace(file_path, '^so-[^/]+/', '') AS file_name,
        CASE
            WHEN file_name = 'so_info.csv' THEN 'header'
            WHEN NOT ends_with(file_name, '-raw.csv') THEN NULL
            WHEN starts_with(file_name, 'sales_invoices/') THEN 'sales'
            WHEN starts_with(file_name, 'purchase_orders/') THEN 'purchase'
        END AS side,
        string_split(file_text, chr(10)) AS lines
    FROM order_files
    WHERE regexp_matches(file_path, '^so-[^/]+/')
),
numbered AS (
    SELECT * EXCLUDE (lines),
        (generate_subscripts(lines, 1) - 1)::INT AS line_no,
        regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
),
split AS (
    SELECT *,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM numbered
),
records AS (
    SELECT r.*, h.fields AS labels
    FROM split r
    JOIN split h ON h.sales_order_id = r.sales_order_id AND h.file_name = r.file_name
    WHERE h.line_no = 0
        AND r.line_no > 0
        AND r.line <> ''
        AND len(string_split(r.line, '"')) % 2 = 1
        AND len(r.fields) = len(h.fields)
),
clients AS (
    SELECT sales_order_id, fields[list_position(labels, 'client_number')] AS client_number
    FROM records
    WHERE side = 'header'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY sales_order_id)
)
SELECT
    sales_order_id,
    file_name,
    line_no,
    side,
    fields[list_position(labels, 'doc_type')] AS doc_type,
    fields[list_position(labels, if(side = 'sales', 'doc_no', 'material_document'))] AS doc_no,
    fields[list_position(labels, if(side = 'sales', 'on', 'document_date'))] AS doc_date,
    fields[list_position(labels, if(side = 'sales', 'ref_value', 'amount'))] AS amount,
    fields[list_position(labels, 'clearing_date')] AS clearing_date,
    fields[list_position(labels, 'supplier_num')] AS supplier_num,
    client_number
FROM records LEFT JOIN clients USING (sales_order_id)
WHERE side IN ('sales', 'purchase')
