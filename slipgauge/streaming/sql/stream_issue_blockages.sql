SELECT DISTINCT
    issue_id, update_id, task_id, reported_date,
    (update_date - reported_date)::INTEGER AS days_after,
    delay_reason_code
FROM issues_ncr_rfi
JOIN task_progress_updates USING (task_id)
WHERE severity = 'High' AND status_flag = 'Blocked' AND update_date - reported_date BETWEEN 0 AND 14
