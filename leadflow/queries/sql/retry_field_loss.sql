-- The members of the latest payloads that lie outside the retry schema.
-- uses: latest_payloads
WITH leads AS (
    SELECT lead_data FROM parsed_records SEMI JOIN latest_payloads USING (record_partition, record_offset)
), members AS (
    SELECT 'lead' AS scope, unnest(list_distinct(json_keys(lead_data))) AS member_name FROM leads
    UNION ALL
    SELECT 'Id', unnest(list_distinct(json_keys(lead_data, '$.Id'))) FROM leads
)
SELECT scope, member_name, count(*) AS requests, count(*) / (SELECT count(*) FROM leads) AS request_share
FROM members
WHERE member_name NOT IN CASE scope WHEN 'lead' THEN ['Id', 'Val'] ELSE ['Sequence', 'Source', 'Name'] END
GROUP BY scope, member_name
