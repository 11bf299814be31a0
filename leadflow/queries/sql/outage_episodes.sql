-- Runs of hours in which at least half of the calls were faults.
-- uses: delivery_calls
WITH down AS (
    SELECT date_trunc('hour', finished) AS hour_start,
           count(*) AS calls,
           count(*) FILTER (status_code IS NULL OR status_code >= 500) AS faults
    FROM delivery_calls
    GROUP BY ALL
    HAVING 2 * faults >= calls
)
SELECT min(hour_start) AT TIME ZONE 'UTC' AS started_at,
       (max(hour_start) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS ended_at,
       count(*)::INTEGER AS down_hours,
       sum(calls)::BIGINT AS calls,
       sum(faults)::BIGINT AS faults
FROM (SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS episode FROM down)
GROUP BY episode
