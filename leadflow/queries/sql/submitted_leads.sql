-- Each submission with its retry flag and the lead that it names.
-- uses: submission_credentials
SELECT DISTINCT seq, received_at, remote_addr, is_retry,
       try_cast(body AS JSON) ->> '$.Id.Source' AS lead_source,
       try_cast(body AS JSON) ->> '$.Id.Sequence' AS lead_sequence
FROM lead_submissions JOIN submission_credentials USING (seq)
