-- Each day's five commonest failures.
-- uses: delivery_calls
SELECT finished_date,
       row_number() OVER (PARTITION BY finished_date ORDER BY failures DESC, code, pattern)::INTEGER AS reason_rank,
       code AS status_code,
       pattern,
       failures,
       failures / sum(failures) OVER (PARTITION BY finished_date) AS failure_share,
       example_seq
FROM (
    SELECT finished::DATE AS finished_date,
           coalesce(status_code, 0) AS code,
           regexp_replace(response, '[0-9]+', '#', 'g') AS pattern,
           count(*) AS failures,
           min(seq) AS example_seq
    FROM delivery_calls
    WHERE NOT delivered
    GROUP BY ALL
)
QUALIFY reason_rank <= 5
