UNPIVOT (
    SELECT
        (SELECT count(*) FROM projects) AS projects,
        (SELECT count(*) FROM tasks) AS tasks,
        (SELECT count(*) FROM task_progress_updates) AS task_progress_updates,
        (SELECT count(*) FROM issues_ncr_rfi) AS issues_ncr_rfi,
        (SELECT count(*) FROM weather_log) AS weather_log,
        (SELECT count(*) FROM task_dependencies) AS task_dependencies
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
