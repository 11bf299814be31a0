-- The records with a request id and a lead object.
-- uses: parsed_records
SELECT record_partition, record_offset, request_id,
       json_type(lead_data, '$.Id') IS NOT DISTINCT FROM 'OBJECT' AS has_id,
       lead_data ->> '$.Id.Sequence' AS lead_sequence,
       lead_data ->> '$.Id.Source' AS lead_source,
       lead_data ->> '$.Id.Name' AS lead_name,
       lead_data ->> '$.Val' AS lead_val
FROM parsed_records
WHERE request_id IS NOT NULL AND json_type(lead_data) = 'OBJECT'
