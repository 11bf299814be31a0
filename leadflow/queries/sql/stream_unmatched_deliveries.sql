-- Submissions and results that lack each other or lie more than ten seconds apart.
SELECT DISTINCT seq,
       CASE WHEN finished_at IS NULL THEN 'no_result'
            WHEN received_at IS NULL THEN 'no_submission'
            WHEN finished_at > received_at + INTERVAL 10 SECOND THEN 'overdue' END AS problem,
       received_at,
       finished_at
FROM lead_submissions FULL JOIN delivery_results USING (seq)
WHERE problem IS NOT NULL
