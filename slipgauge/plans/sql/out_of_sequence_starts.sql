-- uses: fact_task_progress, latest_reports
WITH reported AS (
    SELECT
        task_id, tasks.project_id, actual_start_date, actual_finish_date,
        ifnull(
            actual_finish_date, if(status_flag IN ('In Progress', 'Blocked'), update_date, NULL)
        ) AS soonest_finish
    FROM tasks
    JOIN fact_task_progress USING (task_id)
    WHERE update_id IN (SELECT update_id FROM latest_reports)
)
SELECT
    predecessor_task_id,
    successor_task_id,
    later.project_id,
    earlier.actual_finish_date AS predecessor_finish,
    later.actual_start_date AS successor_start,
    max(earlier.soonest_finish - later.actual_start_date + ifnull(lag_days, 0)) AS days_early,
    earlier.actual_finish_date IS NULL AS predecessor_unfinished
FROM task_dependencies
JOIN reported AS earlier ON earlier.task_id = predecessor_task_id
JOIN reported AS later ON later.task_id = successor_task_id
WHERE predecessor_task_id <> successor_task_id
GROUP BY ALL
HAVING days_early > 0
