-- Precision, recall and F1 of two text packages against the hand labels, class by class.
WITH terms AS (
    SELECT
        example_id,
        label,
        unnest(list_append(regexp_extract_all(lower(clean_text), '[^ \t-\r]+'), '')) AS term
    FROM labeled_comments
    WHERE clean_text IS NOT NULL AND label IN (0, 1, 2)
),
-- One row per package, example and class, which says whether that class is the predicted one.
calls AS (
    SELECT
        package_name,
        class_index,
        label = class_index AS is_true,
        row_number() OVER (
            PARTITION BY package_name, example_id ORDER BY sum(weight) DESC, class_index
        ) = 1 AS is_predicted
    FROM terms JOIN model_weights USING (term)
    WHERE package_name IN ('mood_v1', 'mood_v2')
    GROUP BY package_name, example_id, label, class_index
),
counts AS (
    SELECT
        package_name,
        class_index,
        count(*) FILTER (is_true) AS n_true,
        count(*) FILTER (is_predicted) AS n_predicted,
        count(*) FILTER (is_true AND is_predicted) AS n_correct
    FROM calls
    GROUP BY package_name, class_index
)
SELECT
    *,
    n_correct / nullif(n_predicted, 0) AS "precision",
    n_correct / nullif(n_true, 0) AS recall,
    2 * n_correct / nullif(n_true + n_predicted, 0) AS f1,
    sum(n_correct) OVER package / sum(n_true) OVER package AS accuracy
FROM counts
WINDOW package AS (PARTITION BY package_name)
