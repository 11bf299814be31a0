-- Leases and reuse per lifetime.
-- uses: leases_by_lifetime
SELECT lifetime_minutes,
       count(requests) AS leases,
       coalesce(sum(requests - 1), 0)::BIGINT AS reused,
       count(*) FILTER (requests = 1) AS single_use,
       coalesce(max(requests), 0) AS max_requests
FROM (SELECT unnest([30, 90, 360, 1440, 4320]) AS lifetime_minutes)
LEFT JOIN leases_by_lifetime USING (lifetime_minutes)
GROUP BY ALL
