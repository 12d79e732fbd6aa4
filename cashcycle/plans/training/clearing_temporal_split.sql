WITH labelled AS (
    SELECT
        sales_order_id,
        invoice_num,
        invoice_date,
        if(
            row_number() OVER (ORDER BY invoice_date DESC, sales_order_id DESC, invoice_num DESC)
                <= (count(*) OVER () + 4) // 5,
            'test',
            'train'
        ) AS split,
        (clearing_date - invoice_date)::INT AS delay_days,
        CASE WHEN delay_days <= 7 THEN 'fast' WHEN delay_days <= 45 THEN 'medium' ELSE 'long' END
            AS regime
    FROM invoices
    WHERE clearing_date >= invoice_date
)
SELECT *, count(*) OVER (PARTITION BY split, regime) AS n_in_regime FROM labelled
