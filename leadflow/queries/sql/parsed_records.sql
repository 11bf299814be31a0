-- Each queue record with its value as JSON, or null if it is none.
SELECT *,
       try_cast(try(decode(record_value)) AS JSON) AS envelope,
       envelope ->> '$.RequestId' AS request_id,
       envelope -> '$.LeadData' AS lead_data
FROM dead_letters
