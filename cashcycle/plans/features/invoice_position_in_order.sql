SELECT
    sales_order_id,
    invoice_num,
    row_number() OVER (its_order ORDER BY invoice_date NULLS LAST, invoice_num) AS invoice_sequence,
    count(*) OVER its_order AS n_in_order,
    invoice_sequence / n_in_order AS sequence_fraction,
    abs(amount)::DOUBLE / nullif(sum(abs(amount)) OVER its_order, 0)::DOUBLE AS amount_share,
    count(*) OVER (PARTITION BY invoice_num) AS n_same_number,
    n_same_number > 1 AS is_duplicate_number
FROM invoices
WINDOW its_order AS (PARTITION BY sales_order_id)
