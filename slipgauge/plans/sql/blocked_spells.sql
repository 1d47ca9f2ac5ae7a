-- uses: dated_reports
WITH runs AS (
    SELECT task_id, min(report_no) AS first_no, count(*) AS update_count
    FROM (
        SELECT *, report_no - row_number() OVER (PARTITION BY task_id ORDER BY report_no) AS run
        FROM dated_reports
        WHERE status_flag = 'Blocked'
    )
    GROUP BY task_id, run
)
SELECT
    opening.update_id AS first_update_id,
    runs.task_id,
    opening.project_id,
    opening.update_date AS blocked_from,
    ending.update_date AS released_on,
    (ending.update_date - opening.update_date)::INTEGER AS blocked_days,
    update_count,
    opening.delay_reason_code
FROM runs
JOIN dated_reports AS opening ON opening.task_id = runs.task_id AND opening.report_no = first_no
LEFT JOIN dated_reports AS ending
    ON ending.task_id = runs.task_id AND ending.report_no = first_no + update_count
