-- Each row's versions under daily runs, which attempt it for as long as it is queued and eligible.
-- uses: ledger_register, retry_outcomes
WITH RECURSIVE versions AS (
    SELECT request_id, 1 AS version_no, CASE WHEN inserted THEN 'registered' ELSE 'existing' END AS change_kind,
           retry_count, last_retry_status, last_response, updated_ts AS valid_from
    FROM ledger_register
    UNION ALL
    SELECT versions.request_id, version_no + 1, 'attempt', retry_count + 1,
           coalesce(outcome.last_retry_status, 'Failure'),
           coalesce(outcome.last_response, '408: Request timeout'),
           TIMESTAMPTZ '2024-02-01 00:00:00+00' + to_hours(24 * (version_no - 1))
    FROM versions
    SEMI JOIN latest_payloads USING (request_id)
    LEFT JOIN retry_outcomes AS outcome ON outcome.request_id = versions.request_id AND attempt - 1 = retry_count
    WHERE retry_count < 4 AND versions.last_retry_status != 'Success'
)
SELECT *, lead(valid_from) OVER (PARTITION BY request_id ORDER BY version_no) AS valid_to FROM versions
