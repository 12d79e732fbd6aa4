SELECT
    make_timestamp(epoch_us(captured_at))::DATE AS capture_day,
    side,
    count(*) AS n_lines,
    count(*) FILTER (clearing_date IS NULL OR trim(clearing_date, E' \t\r\n') = '')
        AS n_no_clearing,
    n_no_clearing / n_lines AS no_clearing_share
FROM (SELECT DISTINCT * FROM invoice_lines)
GROUP BY capture_day, side
