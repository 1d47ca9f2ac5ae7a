WITH cells AS (
    SELECT 'projects' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM projects)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tasks', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tasks)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'task_progress_updates', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM task_progress_updates)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'issues_ncr_rfi', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM issues_ncr_rfi)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'weather_log', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_log)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'task_dependencies', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM task_dependencies)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    declared.table_name,
    declared.column_name,
    count(cells.table_name) AS total_rows,
    count(cells.table_name) - count(cell) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(*) FILTER (cell = 'None') AS none_rows,
    count(*) FILTER (cell NOT IN ('', 'None')) = 0 AS all_missing
FROM information_schema.columns AS declared
LEFT JOIN cells USING (table_name, column_name)
WHERE declared.table_name IN (
    'projects', 'tasks', 'task_progress_updates', 'issues_ncr_rfi', 'weather_log',
    'task_dependencies'
)
GROUP BY declared.table_name, declared.column_name
