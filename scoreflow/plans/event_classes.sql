-- Each complete event, classed by the thresholds 10 and 100 on its amount.
SELECT
    event_id AS id,
    event_type,
    value AS amount,
    CAST(CASE WHEN value < 10 THEN 0 WHEN value < 100 THEN 1 ELSE 2 END AS DOUBLE) AS prediction,
    make_timestamptz(epoch_us(ts)) AS "timestamp",
    CASE WHEN value < 10 THEN 'low' WHEN value < 100 THEN 'mid' ELSE 'high' END AS prediction_label
FROM events
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND NOT isnan(value)
