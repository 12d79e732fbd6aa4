WITH cells AS (
    FROM opportunities UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
counted AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    column_name,
    sum(n)::BIGINT AS n_rows,
    sum(if(cell IS NULL, 0, n))::BIGINT AS n_filled,
    max(n) / sum(n) AS top_share,
    count(*) = 1 AND n_filled = n_rows AS is_constant,
    top_share > 0.9 OR contains(column_name, 'winner') OR column_name IN (
        'booking_are', 'awarded_to_epc', 'user_country', 'ifa_number', 'opportunity_id',
        'bid_submission_date', 'bid_validity'
    ) AS is_dropped
FROM counted
GROUP BY column_name
