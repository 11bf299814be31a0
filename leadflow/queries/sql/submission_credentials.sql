-- The retry flag and the authentication headers of each submission.
WITH flags AS (
    SELECT seq, headers,
           [lower(try(url_decode(piece[instr(piece, '=') + 1:])))
            FOR piece IN string_split(query_string, '&')
            IF contains(piece, '=') AND lower(try(url_decode(split_part(piece, '=', 1)))) = 'retryjob'] AS said
    FROM lead_submissions
)
SELECT DISTINCT seq,
       said IS NOT DISTINCT FROM ['true'] AS is_retry,
       [line.value FOR line IN headers IF lower(line.name) = 'authorizationtoken'][1] AS auth_token,
       [line.value FOR line IN headers IF lower(line.name) = 'authorizationid'][1] AS auth_id,
       coalesce(auth_token != '' AND auth_id != '', false) AS headers_present
FROM flags
