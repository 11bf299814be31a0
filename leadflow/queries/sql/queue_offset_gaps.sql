-- Neighbouring records whose offsets are not consecutive.
SELECT record_partition,
       lag(record_offset) OVER by_offset + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing,
       lag(record_ts) OVER by_offset AS before_ts,
       record_ts AS after_ts
FROM dead_letters
WINDOW by_offset AS (PARTITION BY record_partition ORDER BY record_offset)
QUALIFY missing > 0
