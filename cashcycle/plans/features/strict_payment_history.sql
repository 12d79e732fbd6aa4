WITH earlier AS (
    SELECT o.sales_order_id, o.reference_date, f.amount, f.delay,
        coalesce(f.clearing_date < o.reference_date, false) AS is_paid
    FROM (
        SELECT *, coalesce(so_date, created_date, close_date, req_deliv_date) AS reference_date
        FROM sales_orders
    ) o
    LEFT JOIN ${invoice_facts} f
        ON f.client_number IS NOT DISTINCT FROM o.client_number
        AND f.invoice_date < o.reference_date
)
SELECT
    sales_order_id,
    reference_date,
    count(amount) AS n_prior,
    count(*) FILTER (is_paid) AS n_paid,
    avg(delay) FILTER (is_paid) AS delay_mean,
    n_paid / nullif(n_prior, 0) AS paid_rate,
    coalesce(sum(abs(amount)) FILTER (NOT is_paid), 0)::DECIMAL(28, 2) AS unpaid_abs_amount
FROM earlier
GROUP BY sales_order_id, reference_date
