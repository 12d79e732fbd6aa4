SELECT
    sales_order_id,
    invoice_num,
    count(invoice_date) OVER pair AS pair_n_rows,
    count(delay) OVER pair AS pair_delay_count,
    avg(delay) OVER pair AS pair_delay_mean,
    avg(dated_amount) OVER pair AS pair_abs_amount_mean,
    count(invoice_date) OVER book AS all_n_rows,
    count(delay) OVER book AS all_delay_count,
    avg(delay) OVER book AS all_delay_mean,
    avg(dated_amount) OVER book AS all_abs_amount_mean
FROM (
    SELECT *,
        coalesce(invoice_date - DATE '1800-01-01', 0) AS day_number,
        if(invoice_date IS NULL, NULL, abs(amount)) AS dated_amount
    FROM ${invoice_facts}
)
WINDOW
    pair AS (
        PARTITION BY client_number, terms_of_payment
        ORDER BY day_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    book AS (ORDER BY day_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
