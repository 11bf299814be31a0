-- Each outcome with its UTC time and duration.
-- uses: delivery_outcomes
SELECT DISTINCT delivery_outcomes.*, finished_at AT TIME ZONE 'UTC' AS finished, error_kind, elapsed_ms
FROM delivery_outcomes JOIN delivery_results USING (seq)
