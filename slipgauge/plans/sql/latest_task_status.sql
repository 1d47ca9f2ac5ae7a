-- uses: latest_reports
SELECT
    task_id, project_id, update_id, update_date, actual_pct_complete, planned_pct_complete,
    status_flag, delay_reason_code
FROM latest_reports
