-- Each day's peak of a running count of live leases.
-- uses: token_leases
WITH events AS (
    SELECT unnest([issued_at, expires_at]) AT TIME ZONE 'UTC' AS instant, unnest([1, -1]) AS step FROM token_leases
), levels AS (
    SELECT *, sum(step) OVER (ORDER BY instant) AS live
    FROM (FROM events UNION ALL SELECT DISTINCT instant::DATE, 0 FROM events)
)
SELECT instant::DATE AS lease_date,
       count(*) FILTER (step = 1) AS issued,
       count(*) FILTER (step = -1) AS expired,
       max(live)::BIGINT AS peak_live,
       arg_min(instant, (-live, instant)) AT TIME ZONE 'UTC' AS peak_at
FROM levels
GROUP BY ALL
