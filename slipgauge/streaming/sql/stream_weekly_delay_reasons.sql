SELECT
    project_id,
    date_trunc('week', update_date)::DATE AS week_start,
    delay_reason_code,
    count(DISTINCT update_id) AS update_count,
    count(DISTINCT update_id) FILTER (status_flag = 'Blocked') AS blocked_count
FROM task_progress_updates
WHERE update_date IS NOT NULL AND delay_reason_code <> 'None'
GROUP BY ALL
