WITH orders AS (
    SELECT
        sales_order_id,
        coalesce(so_date, created_date, close_date, req_deliv_date) AS placed,
        unnest(['client', 'terms']) AS kept_by,
        unnest([client_number, terms_of_payment]) AS group_key
    FROM sales_orders
),
facts AS (
    SELECT *,
        unnest(['client', 'terms']) AS kept_by,
        unnest([client_number, terms_of_payment]) AS group_key
    FROM ${invoice_facts}
),
history AS (
    SELECT
        o.sales_order_id AS id,
        o.kept_by,
        count(f.invoice_num) AS n_rows,
        count(DISTINCT f.sales_order_id) AS n_orders,
        count(DISTINCT f.invoice_num) AS n_invoices,
        count(delay) AS delay_count, avg(delay) AS delay_mean,
        count(lateness) AS lateness_count, avg(lateness) AS lateness_mean,
        count(term) AS term_count, avg(term) AS term_mean,
        count(lead_days) AS lead_count, avg(lead_days) AS lead_mean,
        count(amount) AS amount_count, avg(amount) AS amount_mean,
        count(amount) AS abs_amount_count, avg(abs(amount)) AS abs_amount_mean,
        count(cash) AS cash_count, avg(cash) AS cash_mean,
        count(cash) AS abs_cash_count, avg(abs(cash)) AS abs_cash_mean,
        count(order_amount) AS order_amount_count, favg(order_amount) AS order_amount_mean,
        count(order_revenue) AS order_revenue_count, favg(order_revenue) AS order_revenue_mean,
        count(cleared) AS cleared_count, avg(cleared) AS cleared_mean
    FROM orders o
    LEFT JOIN facts f
        ON f.kept_by = o.kept_by
        AND f.group_key IS NOT DISTINCT FROM o.group_key
        AND f.invoice_date < o.placed
    GROUP BY ALL
)
SELECT
    hist_client_id AS sales_order_id,
    * EXCLUDE (hist_client_id, hist_client_kept_by, hist_terms_id, hist_terms_kept_by)
FROM (SELECT COLUMNS('(.+)') AS "hist_client_\1" FROM history WHERE kept_by = 'client')
JOIN (SELECT COLUMNS('(.+)') AS "hist_terms_\1" FROM history WHERE kept_by = 'terms')
    ON hist_client_id = hist_terms_id
