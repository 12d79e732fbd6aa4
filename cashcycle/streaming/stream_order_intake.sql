SELECT
    sales_order_id,
    max(capture_id) AS capture_id,
    arg_max(captured_at, capture_id) AS captured_at,
    status,
    count(DISTINCT capture_id) AS n_captures
FROM order_screens JOIN ${order_header_clean} USING (sales_order_id)
GROUP BY sales_order_id, status
