-- uses: risk_score_v2, task_progress_summary
SELECT
    project_id, ifnull(blocked_count, 0) AS blocked_tasks, work_stop_days, open_issues, risk_score,
    risk_category
FROM risk_score_v2
LEFT JOIN task_progress_summary USING (project_id)
