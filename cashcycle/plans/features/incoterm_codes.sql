-- DuckDB has no compatibility decomposition, so this holds for accents but not for ligatures.
WITH cleaned AS (
    SELECT
        sales_order_id,
        upper(replace(trim(incoterms, E' \t\r\n'), 'ß', 'ss')) AS shouted,
        CASE WHEN shouted NOT IN ('NAN', 'NAT', 'NONE', 'NULL') THEN
            nullif(trim(regexp_replace(strip_accents(shouted), '[^0-9A-Z]+', ' ', 'g')), '')
        END AS incoterm_clean,
        ['EXW', 'FCA', 'FAS', 'FOB', 'CFR', 'CIF', 'CPT', 'CIP', 'DAP', 'DPU', 'DDP'] AS codes
    FROM sales_orders
),
coded AS (
    SELECT *,
        list_filter(
            [left(incoterm_clean, 3)] || string_split(incoterm_clean, ' '),
            lambda word: list_contains(codes, word)
        )[1] AS incoterm_code
    FROM cleaned
)
SELECT
    sales_order_id,
    incoterm_clean,
    incoterm_code,
    left(incoterm_code, 1) AS incoterm_group,
    if(incoterm_code IS NULL, string_split(incoterm_clean, ' ')[1], NULL) AS unknown_prefix,
    incoterm_code IS NOT NULL AS is_standard,
    coalesce(incoterm_group IN ('C', 'D'), false) AS seller_pays_transport,
    coalesce(incoterm_group = 'D', false) AS seller_delivers,
    coalesce(incoterm_code = 'DDP', false) AS seller_pays_duties
FROM coded
