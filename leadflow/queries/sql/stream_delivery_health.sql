-- The calls of each hour.
-- uses: delivery_calls
SELECT date_trunc('hour', finished) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS calls,
       count(*) FILTER (delivered) AS delivered,
       count(*) FILTER (error_kind = 'timeout') AS timeouts,
       count(*) FILTER (NOT delivered) / count(*) AS failure_rate,
       sum(elapsed_ms) / count(elapsed_ms) AS mean_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms
FROM delivery_calls
GROUP BY ALL
