WITH texts AS (
    SELECT
        row_no,
        field_name,
        trim(written, E' \t\r\n') AS t,
        replace(replace(regexp_replace(t, '[()€]', '', 'g'), 'EUR', ''), ' ', '') AS bare,
        replace(bare, ',', if(contains(bare, '.'), '', '.')) AS accounting_text,
        translate(trim(replace(written, 'EUR', ''), E' \t\r\n'), '_,', '.') AS ocr_text,
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)' AS number,
        if(regexp_full_match(accounting_text, number), accounting_text, NULL)::DOUBLE AS plain
    FROM opportunities UNPIVOT INCLUDE NULLS (
        written FOR field_name IN (
            amount, amount_converted, expected_revenue, expected_revenue_converted
        )
    )
)
SELECT
    row_no,
    field_name,
    if(starts_with(t, '(') AND ends_with(t, ')'), -abs(plain), plain) AS accounting_value,
    if(regexp_full_match(ocr_text, number), ocr_text, NULL)::DOUBLE AS ocr_value,
    accounting_value IS DISTINCT FROM ocr_value AS disagree
FROM texts
