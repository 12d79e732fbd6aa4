WITH last_headers AS (
    SELECT report_id, report_kind, arg_max(labels, line_no) AS labels
    FROM ${report_table_lines}
    WHERE is_header AND report_kind IN ('billing', 'po_history')
    GROUP BY ALL
),
labelled AS (
    SELECT report_id, report_kind,
        generate_subscripts(labels, 1)::INT AS column_position,
        unnest(labels) AS label
    FROM last_headers
),
repeats AS (
    SELECT *, row_number() OVER (PARTITION BY report_id, label ORDER BY column_position) AS nth
    FROM labelled
)
SELECT
    report_kind,
    column_position,
    if(nth = 1, label, label || '_' || nth) AS column_name,
    count(*) AS n_reports
FROM repeats
GROUP BY ALL
