-- uses: dated_reports
SELECT update_id, anomaly, task_id, update_date
FROM (
    SELECT
        this.update_id, this.task_id, this.update_date,
        this.actual_pct_complete < prior.actual_pct_complete AS progress_fell,
        prior.status_flag = 'Completed' AND this.status_flag IN ('In Progress', 'Blocked')
            AS reopened,
        this.update_date = prior.update_date AS same_day,
        this.actual_pct_complete < 0 OR this.actual_pct_complete > 100 AS out_of_range,
        CASE
            WHEN this.status_flag = 'Completed' THEN this.actual_pct_complete < 100
            WHEN this.status_flag IN ('In Progress', 'Blocked') THEN this.actual_pct_complete >= 100
        END AS status_mismatch
    FROM dated_reports AS this
    LEFT JOIN dated_reports AS prior
        ON prior.task_id = this.task_id AND prior.report_no = this.report_no - 1
) UNPIVOT (
    applies FOR anomaly IN (progress_fell, reopened, same_day, out_of_range, status_mismatch)
)
WHERE applies
