WITH texts AS (
    SELECT *,
        split_part(net_value, 'EUR', 1) AS before_eur,
        CASE
            WHEN contains(net_value, 'EUR') THEN regexp_extract(rtrim(before_eur, ' '), '[0-9.]*$')
            ELSE replace(replace(trim(net_value, E' \t\r\n'), '_', '.'), ',', '')
        END AS current_text,
        trim(replace(before_eur, '_', '.'), E' \t\r\n') AS pointed,
        CASE
            WHEN NOT contains(net_value, 'EUR') THEN NULL
            WHEN contains(pointed, '.') OR length(pointed) < 3 THEN pointed
            ELSE left(pointed, length(pointed) - 3) || '.' || right(pointed, 2)
        END AS retired_text,
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)' AS number
    FROM order_headers
)
SELECT
    sales_order_id,
    ordered.repaired AS so_date,
    wanted.repaired AS req_deliv_date,
    if(regexp_full_match(current_text, number), current_text, NULL)::DOUBLE AS net_value,
    if(regexp_full_match(retired_text, number), retired_text, NULL)::DOUBLE AS net_value_retired
FROM texts t
LEFT JOIN ${repaired_dates} ordered ON ordered.written = t.so_date
LEFT JOIN ${repaired_dates} wanted ON wanted.written = t.req_deliv_date
