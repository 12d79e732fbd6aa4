WITH codes AS (
    SELECT
        sales_order_id,
        regexp_replace(upper(trim(terms_of_payment, E' \t\r\n')), '[ \t\r\n]+', ' ', 'g') AS code,
        if(code IN ('', 'NAN', 'NAT', 'NONE', 'NULL'), NULL, code) AS code_clean,
        regexp_replace(code_clean, '[ _/-]', '', 'g') AS code_compact,
        CASE
            WHEN regexp_matches(code_clean, '[ _/-][0-9]{1,3}$')
                THEN regexp_extract(code_clean, '[0-9]+$')
            WHEN regexp_matches(code_compact, '[A-Z][0-9]{1,3}$')
                THEN regexp_extract(code_compact, '[0-9]+$')
            WHEN regexp_full_match(code_compact, '[0-9]+')
                THEN right(code_compact, if(length(code_compact) = 3, 1, 2))
        END::INT AS stated_days
    FROM sales_orders
)
SELECT
    sales_order_id,
    code_clean,
    code_compact,
    if(right(code_clean, 1) BETWEEN 'A' AND 'Z', right(code_clean, 1), NULL) AS suffix_letter,
    CASE
        WHEN regexp_matches(code_compact, '^[0-9]{2}') THEN left(code_compact, 2)
        ELSE regexp_replace(code_compact, '^([0-9A-Z]+?)([0-9]{1,3})$', '\1')
    END AS family,
    if(stated_days > 365, NULL, stated_days) AS terms_days,
    CASE
        WHEN terms_days IS NULL THEN 'unknown'
        WHEN terms_days = 0 THEN 'immediate'
        WHEN terms_days <= 15 THEN '001_015_days'
        WHEN terms_days <= 30 THEN '016_030_days'
        WHEN terms_days <= 60 THEN '031_060_days'
        WHEN terms_days <= 90 THEN '061_090_days'
        ELSE 'gt_090_days'
    END AS bucket,
    terms_days IS NOT NULL AS is_interpretable,
    suffix_letter IS NOT NULL AS has_suffix_letter,
    coalesce(regexp_full_match(code_compact, '[0-9]+'), false) AS is_numeric_code,
    coalesce(regexp_matches(code_compact, '[A-Z]'), false) AS has_alpha,
    coalesce(contains(code_compact, 'E'), false) AS has_e_marker
FROM codes
