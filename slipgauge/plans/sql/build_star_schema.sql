-- uses: dim_delay_reasons
UNPIVOT (
    SELECT
        (SELECT count(*) FROM projects) AS DimProjects,
        (SELECT count(*) FROM tasks) AS DimTasks,
        (SELECT count(*) FROM dim_delay_reasons) AS DimDelayReasons,
        (SELECT count(*) FROM projects) AS FactProjectMetrics,
        (SELECT count(DISTINCT update_id) FROM task_progress_updates) AS FactTaskProgress,
        (SELECT count(DISTINCT issue_id) FROM issues_ncr_rfi) AS FactIssues,
        (SELECT count(DISTINCT weather_id) FROM weather_log) AS FactWeatherImpact
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
