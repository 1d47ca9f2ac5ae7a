-- CSV cannot tell the text NULL from a null.
-- uses: fact_task_progress
SELECT * REPLACE (
    nullif(status_flag, 'NULL') AS status_flag,
    nullif(delay_reason_code, 'NULL') AS delay_reason_code,
    nullif(remarks, 'NULL') AS remarks
)
FROM fact_task_progress
