WITH numbered AS (
    SELECT
        sales_order_id,
        regexp_extract(caption, '[0-9]{6,}') AS doc_number,
        line_no,
        lower(regexp_replace(caption, '(?s)[0-9]{6}.*', '')) AS words,
        regexp_extract(caption, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AS doc_date
    FROM document_flow
    WHERE regexp_matches(caption, '[0-9]{6}')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY sales_order_id, doc_number)
)
SELECT
    sales_order_id,
    doc_number,
    line_no,
    CASE
        WHEN contains(words, 'final invoice') THEN 'final_invoice'
        WHEN contains(words, 'partial invoice') THEN 'partial_invoice'
        WHEN contains(words, 'cancel. invoice') THEN 'cancelled_invoice'
        WHEN contains(words, 'cancel. partial inv.') THEN 'cancelled_partial_invoice'
        WHEN contains(words, 'purchase order') THEN 'purchase_order'
        WHEN contains(words, 'down payment invoice') THEN 'down_payment_invoice'
        WHEN contains(words, 'down p. inv. rect') THEN 'down_payment_invoice_recification'
        WHEN contains(words, 'cancel.downpmt inv') THEN 'cancelled_downpayment_invoice'
        ELSE 'unknown'
    END AS doc_type,
    doc_date,
    CASE
        WHEN contains(doc_type, 'inv') THEN 'sales'
        WHEN doc_type = 'purchase_order' THEN 'purchasing'
        ELSE 'none'
    END AS route
FROM numbered
WHERE doc_date <> ''
