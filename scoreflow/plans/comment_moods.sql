-- Each complete comment with the mood that the weights of mood_v1 give its text.
WITH comments AS (
    SELECT * FROM source_comments
    WHERE id IS NOT NULL AND clean_text IS NOT NULL AND created_at IS NOT NULL
),
-- The empty term, once per text, brings in the intercepts.
terms AS (
    SELECT
        clean_text,
        unnest(list_append(regexp_extract_all(lower(clean_text), '[^ \t-\r]+'), '')) AS term
    FROM (SELECT DISTINCT clean_text FROM comments)
),
moods AS (
    SELECT clean_text, class_index
    FROM terms JOIN model_weights USING (term)
    WHERE package_name = 'mood_v1'
    GROUP BY clean_text, class_index
    QUALIFY row_number() OVER (PARTITION BY clean_text ORDER BY sum(weight) DESC, class_index) = 1
)
SELECT
    id,
    clean_text,
    CAST(class_index AS DOUBLE) AS prediction,
    created_at AS "timestamp",
    ['good', 'neutral', 'bad'][class_index + 1] AS prediction_label
FROM comments JOIN moods USING (clean_text)
