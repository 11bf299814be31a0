-- The 24-hour leases.
-- uses: leases_by_lifetime
SELECT * EXCLUDE (lifetime_minutes) FROM leases_by_lifetime WHERE lifetime_minutes = 1440
