-- The errors of the best saved single model.
WITH errors AS ${clearing_errors}
SELECT *
FROM errors
WHERE model = (
    SELECT model
    FROM errors
    WHERE model NOT IN ('baseline', 'no_history')
    GROUP BY model
    ORDER BY avg(e * e), avg(abs(e)), model
    LIMIT 1
)
