-- uses: latest_reports
SELECT
    task_category,
    critical_flag,
    count(*) AS total_tasks,
    count(*) FILTER (status_flag = 'Completed') AS completed_tasks,
    count(*) FILTER (status_flag = 'In Progress') AS in_progress_tasks,
    count(*) FILTER (status_flag = 'Blocked') AS blocked_tasks,
    avg(actual_pct_complete) AS avg_completion
FROM tasks
LEFT JOIN latest_reports USING (task_id)
GROUP BY ALL
