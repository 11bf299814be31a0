-- Each latest payload as XML.
-- uses: latest_payloads
WITH escaped AS (
    SELECT request_id, has_id,
           [replace(replace(replace(field, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
            FOR field IN [lead_sequence, lead_source, lead_name, lead_val]] AS texts
    FROM latest_payloads
)
SELECT request_id,
       '<root>'
       || CASE WHEN NOT has_id THEN '<Id />'
               ELSE '<Id>'
                    || coalesce('<Sequence>' || texts[1] || '</Sequence>', '<Sequence />')
                    || coalesce('<Source>' || texts[2] || '</Source>', '<Source />')
                    || coalesce('<Name>' || texts[3] || '</Name>', '<Name />')
                    || '</Id>' END
       || coalesce('<Val>' || texts[4] || '</Val>', '<Val />')
       || '</root>' AS lead_xml
FROM escaped
