-- uses: latest_reports
SELECT
    tasks.project_id, task_id, task_name, task_category, critical_flag, actual_pct_complete,
    status_flag, delay_reason_code,
    if(
        status_flag = 'Blocked',
        'Critical Risk',
        if(actual_pct_complete < 50, 'High Risk', 'Medium Risk')
    ) AS risk_level
FROM tasks
JOIN latest_reports USING (task_id)
WHERE critical_flag = 'Y'
