WITH latest AS (
    SELECT
        sales_order_id,
        order_found,
        trim(client_number, E' \t\r\n') AS client_number,
        trim(so_date, E' \t\r\n') AS so_date,
        trim(incoterms, E' \t\r\n') AS incoterms,
        trim(terms_of_payment, E' \t\r\n') AS terms_of_payment,
        trim(wbs_element, E' \t\r\n') AS wbs_element,
        trim(req_deliv_date, E' \t\r\n') AS req_deliv_date,
        trim(net_value, E' \t\r\n') AS net_value
    FROM order_screens
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY capture_id DESC) = 1
),
judged AS (
    SELECT *,
        CASE
            WHEN NOT order_found THEN 'missing'
            WHEN coalesce(client_number, '') = '' THEN 'no_client'
            WHEN incoterms = '' THEN 'empty_incoterms'
            WHEN coalesce(net_value, '') = '' THEN 'no_net_value'
            WHEN coalesce(so_date, '') = '' THEN 'no_order_date'
            ELSE 'accepted'
        END AS status,
        regexp_extract(net_value, '(?s)^(.*) ', 1) AS before_last_space
    FROM latest
),
tidy AS (
    SELECT
        sales_order_id,
        client_number,
        replace(so_date, ' ', '') AS so_date,
        incoterms,
        nullif(left(terms_of_payment, 4), '') AS terms_of_payment,
        nullif(wbs_element, '') AS wbs_element,
        nullif(replace(req_deliv_date, ' ', ''), '') AS req_deliv_date,
        translate(before_last_space, ' ,', '')
            || substr(net_value, length(before_last_space) + 1) AS net_value
    FROM judged
    WHERE status = 'accepted'
)
SELECT sales_order_id, judged.status, tidy.* EXCLUDE (sales_order_id)
FROM judged LEFT JOIN tidy USING (sales_order_id)
