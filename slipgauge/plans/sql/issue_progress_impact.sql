-- uses: dated_reports
WITH chosen AS (
    SELECT
        issue_id,
        task_id,
        max(report_no) FILTER (update_date <= reported_date) AS first_no,
        max(report_no) FILTER (update_date <= reported_date + 28) AS second_no
    FROM issues_ncr_rfi
    LEFT JOIN dated_reports USING (task_id)
    GROUP BY issue_id, task_id
)
SELECT
    issue_id,
    chosen.task_id,
    earlier.status_flag AS status_at_report,
    earlier.actual_pct_complete AS pct_at_report,
    later.actual_pct_complete AS pct_after,
    (pct_after - pct_at_report)::DECIMAL(20, 2) AS pct_gain
FROM chosen
LEFT JOIN dated_reports AS earlier
    ON earlier.task_id = chosen.task_id AND earlier.report_no = first_no
LEFT JOIN dated_reports AS later ON later.task_id = chosen.task_id AND later.report_no = second_no
