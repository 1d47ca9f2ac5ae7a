WITH pointers AS (
    SELECT 'tasks' AS table_name, project_id FROM tasks
    UNION ALL BY NAME
    SELECT 'task_progress_updates' AS table_name, project_id, task_id FROM task_progress_updates
    UNION ALL BY NAME
    SELECT 'issues_ncr_rfi' AS table_name, project_id, task_id FROM issues_ncr_rfi
    UNION ALL BY NAME
    SELECT 'weather_log' AS table_name, project_id FROM weather_log
    UNION ALL BY NAME
    SELECT 'task_dependencies' AS table_name, * FROM task_dependencies
), checked AS (
    SELECT
        checks.table_name,
        column_name,
        pointers.table_name IS NOT NULL AS is_row,
        project_id,
        CASE column_name
            WHEN 'project_id' THEN project_id
            WHEN 'task_id' THEN task_id
            WHEN 'predecessor_task_id' THEN predecessor_task_id
            ELSE successor_task_id
        END AS target
    FROM (VALUES
        ('tasks', 'project_id'),
        ('task_progress_updates', 'project_id'),
        ('task_progress_updates', 'task_id'),
        ('issues_ncr_rfi', 'project_id'),
        ('issues_ncr_rfi', 'task_id'),
        ('weather_log', 'project_id'),
        ('task_dependencies', 'project_id'),
        ('task_dependencies', 'predecessor_task_id'),
        ('task_dependencies', 'successor_task_id')
    ) AS checks(table_name, column_name)
    LEFT JOIN pointers ON pointers.table_name = checks.table_name
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_row) AS total_rows,
    count(*) FILTER (is_row AND target IS NULL) AS null_rows,
    count(target) - count(p.project_id) - count(t.task_id) AS unknown_rows,
    count(*) FILTER (t.project_id <> checked.project_id) AS other_project_rows
FROM checked
LEFT JOIN projects AS p ON p.project_id = if(column_name = 'project_id', target, NULL)
LEFT JOIN tasks AS t ON t.task_id = if(column_name = 'project_id', NULL, target)
GROUP BY table_name, column_name
