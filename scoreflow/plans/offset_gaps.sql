-- The ranges of offsets that are missing between neighbouring messages of a partition.
SELECT
    partition_id,
    lag(msg_offset) OVER arrival + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER arrival - 1 AS n_missing,
    lag("timestamp") OVER arrival AS time_before,
    "timestamp" AS time_after
FROM messages
WINDOW arrival AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
