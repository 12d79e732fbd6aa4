WITH dates AS (
    SELECT sales_order_id, '' AS invoice_num, date_field, d
    FROM sales_orders UNPIVOT INCLUDE NULLS (
        d FOR date_field IN (so_date, req_deliv_date, close_date, created_date)
    )
    UNION ALL
    SELECT sales_order_id, invoice_num, date_field, d
    FROM invoices UNPIVOT INCLUDE NULLS (d FOR date_field IN (invoice_date, clearing_date))
)
SELECT
    sales_order_id,
    invoice_num,
    date_field,
    day(d)::INT AS date_day,
    month(d)::INT AS date_month,
    year(d)::INT AS date_year,
    round(sin(2 * pi() * day(d) / 31), 9) + 0e0 AS day_sin,
    round(cos(2 * pi() * day(d) / 31), 9) AS day_cos,
    round(sin(2 * pi() * month(d) / 13), 9) AS month_sin,
    round(cos(2 * pi() * month(d) / 13), 9) AS month_cos
FROM dates
