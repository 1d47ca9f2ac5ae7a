WITH found(table_name, column_name, found_value, known) AS (
    SELECT 'tasks', 'critical_flag', critical_flag, ['Y', 'N'] FROM tasks
    UNION ALL
    SELECT
        'task_progress_updates', 'status_flag', status_flag, ['In Progress', 'Blocked', 'Completed']
    FROM task_progress_updates
    UNION ALL
    SELECT
        'task_progress_updates', 'delay_reason_code', delay_reason_code,
        ['None', 'Material Delay', 'Labour Shortage', 'Weather Impact', 'Approval Pending']
    FROM task_progress_updates
    UNION ALL
    SELECT 'issues_ncr_rfi', 'issue_type', issue_type, ['NCR', 'RFI', 'Safety'] FROM issues_ncr_rfi
    UNION ALL
    SELECT 'issues_ncr_rfi', 'severity', severity, ['High', 'Medium', 'Low'] FROM issues_ncr_rfi
    UNION ALL
    SELECT 'issues_ncr_rfi', 'issue_status', issue_status, ['Open', 'Closed'] FROM issues_ncr_rfi
    UNION ALL
    SELECT 'weather_log', 'weather_severity', weather_severity, ['Normal', 'Moderate', 'Severe']
    FROM weather_log
    UNION ALL
    SELECT 'weather_log', 'work_stop_flag', work_stop_flag, ['Y', 'N'] FROM weather_log
)
SELECT
    table_name, column_name, found_value,
    count(*) AS row_count,
    [
        code FOR code IN known
        IF lower(code) = lower(trim(found_value, ' ')) AND strlen(found_value) = length(found_value)
    ][1] AS likely_code
FROM found
WHERE found_value IS NOT NULL AND NOT list_contains(known, found_value)
GROUP BY table_name, column_name, found_value, known
