WITH months AS (
    SELECT
        date_trunc('month', clearing_date)::DATE AS cash_month,
        count(*) AS n_invoices,
        sum(if(direction = 'inflow', amount, 0))::DECIMAL(28, 2) AS inflow,
        sum(if(direction = 'outflow', amount, 0))::DECIMAL(28, 2) AS outflow
    FROM invoices JOIN ${invoice_cash_semantics} USING (sales_order_id, invoice_num)
    WHERE clearing_date IS NOT NULL AND direction IS NOT NULL
    GROUP BY cash_month
)
SELECT *,
    (inflow - outflow)::DECIMAL(28, 2) AS net_cash,
    (sum(inflow - outflow) OVER (ORDER BY cash_month))::DECIMAL(28, 2) AS running_net
FROM months
