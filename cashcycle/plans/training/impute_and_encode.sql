WITH orders AS (
    SELECT *,
        row_number() OVER (ORDER BY so_date DESC NULLS LAST, sales_order_id DESC)
            > (count(*) OVER () + 4) // 5 AS is_train
    FROM sales_orders
),
cells AS (
    SELECT sales_order_id, is_train, field, coalesce(cell, '__MISSING__') AS category
    FROM orders UNPIVOT INCLUDE NULLS (
        cell FOR field IN (client_number, terms_of_payment, product_type, opportunity_owner)
    )
),
codes AS (
    SELECT DISTINCT field, category,
        (dense_rank() OVER (PARTITION BY field ORDER BY category) - 1)::INT AS code
    FROM cells
    WHERE is_train
),
coded AS (
    SELECT
        sales_order_id,
        coalesce(max(code) FILTER (field = 'client_number'), -1) AS client_number_code,
        coalesce(max(code) FILTER (field = 'terms_of_payment'), -1) AS terms_of_payment_code,
        coalesce(max(code) FILTER (field = 'product_type'), -1) AS product_type_code,
        coalesce(max(code) FILTER (field = 'opportunity_owner'), -1) AS opportunity_owner_code
    FROM cells LEFT JOIN codes USING (field, category)
    GROUP BY sales_order_id
)
SELECT
    sales_order_id,
    if(is_train, 'train', 'test') AS split,
    coalesce(net_value, median(net_value) FILTER (is_train) OVER ()) AS net_value,
    coalesce(amount, median(amount) FILTER (is_train) OVER ()) AS amount,
    coalesce(expected_revenue, median(expected_revenue) FILTER (is_train) OVER ())
        AS expected_revenue,
    coded.* EXCLUDE (sales_order_id)
FROM orders JOIN coded USING (sales_order_id)
