-- The counts of one run.
-- uses: retry_worklist, orphaned_requests
SELECT (SELECT count(*) FROM dead_letters) AS records,
       (SELECT count(*) FROM valid_envelopes) AS valid_records,
       (SELECT count(*) FROM latest_payloads) AS seen,
       (SELECT count(*) FROM ledger_register WHERE inserted) AS inserted,
       (SELECT count(*) FROM ledger_register WHERE retry_count < 4 AND last_retry_status != 'Success') AS eligible,
       (SELECT count(*) FROM retry_worklist) AS attempted,
       (SELECT count(*) FROM orphaned_requests) AS orphaned
