UNPIVOT (
    SELECT
        (SELECT count(*) FROM projects) AS vw_ProjectRiskSummary,
        (SELECT count(DISTINCT [contractor_name]) FROM projects) AS vw_ContractorPerformance,
        (SELECT count(DISTINCT [state, city]) FROM projects) AS vw_LocationRisk,
        (
            SELECT count(*)
            FROM tasks
            WHERE critical_flag = 'Y' AND task_id IN (SELECT task_id FROM task_progress_updates)
        ) AS vw_CriticalPathRisk
) ON COLUMNS(*) INTO NAME view_name VALUE row_count
