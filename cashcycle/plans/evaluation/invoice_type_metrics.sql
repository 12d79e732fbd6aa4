WITH counts AS (
    SELECT
        feature_set,
        type_label,
        count(*) FILTER (role = 'invoice_type') AS n_actual,
        count(*) FILTER (role = 'predicted_invoice_type') AS n_predicted,
        count(*) FILTER (role = 'invoice_type' AND hit = 1) AS n_correct,
        n_correct / greatest(n_predicted, 1) AS class_precision,
        n_correct / greatest(n_actual, 1) AS class_recall,
        2 * n_correct / (n_actual + n_predicted) AS class_f1
    FROM ${schedule_errors} UNPIVOT (type_label FOR role IN (invoice_type, predicted_invoice_type))
    GROUP BY feature_set, type_label
)
SELECT *,
    sum(n_correct) OVER its_set / sum(n_actual) OVER its_set AS accuracy,
    avg(class_recall) FILTER (n_actual > 0) OVER its_set AS balanced_accuracy,
    avg(class_f1) OVER its_set AS macro_f1,
    sum(class_f1 * n_actual) OVER its_set / sum(n_actual) OVER its_set AS weighted_f1
FROM counts
WINDOW its_set AS (PARTITION BY feature_set)
