WITH calendar AS (
    SELECT
        d,
        month(d)::INT AS "month",
        quarter(d)::INT AS "quarter",
        (isodow(d) - 1)::INT AS weekday,
        (d - DATE '1970-01-01')::INT AS epoch_day,
        coalesce(day(d + 1) = 1, false) AS month_end,
        coalesce(quarter(d + 1) <> quarter(d), false) AS quarter_end,
        d IS NULL AS missing
    FROM (
        SELECT DISTINCT unnest([created_date, close_date, so_date, req_deliv_date]) AS d
        FROM sales_orders
    )
)
SELECT
    sales_order_id,
    (close_date - created_date)::INT AS created_to_close,
    (so_date - created_date)::INT AS created_to_so,
    (so_date - close_date)::INT AS close_to_so,
    (req_deliv_date - so_date)::INT AS so_to_delivery,
    (req_deliv_date - close_date)::INT AS close_to_delivery,
    (req_deliv_date - created_date)::INT AS created_to_delivery,
    created.* EXCLUDE (created_d),
    closed.* EXCLUDE (close_d),
    ordered.* EXCLUDE (so_d),
    wanted.* EXCLUDE (delivery_d)
FROM sales_orders
JOIN (SELECT COLUMNS('(.+)') AS "created_\1" FROM calendar) created
    ON created_d IS NOT DISTINCT FROM created_date
JOIN (SELECT COLUMNS('(.+)') AS "close_\1" FROM calendar) closed
    ON close_d IS NOT DISTINCT FROM close_date
JOIN (SELECT COLUMNS('(.+)') AS "so_\1" FROM calendar) ordered
    ON so_d IS NOT DISTINCT FROM so_date
JOIN (SELECT COLUMNS('(.+)') AS "delivery_\1" FROM calendar) wanted
    ON delivery_d IS NOT DISTINCT FROM req_deliv_date
