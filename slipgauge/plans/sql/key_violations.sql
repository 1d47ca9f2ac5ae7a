SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'projects' AS table_name, project_id AS key_value FROM projects
    UNION ALL SELECT 'tasks', task_id FROM tasks
    UNION ALL SELECT 'task_progress_updates', update_id FROM task_progress_updates
    UNION ALL SELECT 'issues_ncr_rfi', issue_id FROM issues_ncr_rfi
    UNION ALL SELECT 'weather_log', weather_id FROM weather_log
)
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
