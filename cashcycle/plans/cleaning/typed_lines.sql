-- Each line once, with its dates and amount read. The amount is null if it is unreadable.
SELECT
    l.sales_order_id,
    l.file_name,
    l.line_no,
    l.side,
    nullif(l.doc_no, '') AS invoice_num,
    if(l.side = 'purchase', 'po_invoice', l.doc_type) AS invoice_type,
    issued.repaired AS invoice_date,
    paid.repaired AS stated_clearing,
    if(paid.repaired < issued.repaired, NULL, paid.repaired) AS clearing_date,
    trim(regexp_replace(coalesce(l.amount, ''), '[-,]', '', 'g'), E' \t\r\n') AS unsigned,
    CASE
        WHEN unsigned = '' THEN 0
        WHEN regexp_full_match(unsigned, '[0-9]{1,13}(\.[0-9]{1,2})?')
            THEN unsigned::DECIMAL(18, 2) * if(contains(l.amount, '-'), -1, 1)
    END AS amount
FROM (SELECT DISTINCT * FROM invoice_lines) l
LEFT JOIN ${repaired_dates} issued ON issued.written = l.doc_date
LEFT JOIN ${repaired_dates} paid ON paid.written = l.clearing_date
