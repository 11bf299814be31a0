-- The stream ends with the leases of the whole log.
-- uses: token_leases
SELECT * EXCLUDE (requests) FROM token_leases
