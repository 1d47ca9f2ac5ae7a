WITH latest AS (
    SELECT task_id, update_date, status_flag, actual_pct_complete
    FROM task_progress_updates
    WHERE update_date <= DATE '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY update_date DESC, update_id DESC) = 1
)
SELECT
    task_id, project_id, critical_flag,
    (DATE '2025-03-31' - planned_end_date)::INTEGER AS days_overdue,
    (DATE '2025-03-31' - update_date)::INTEGER AS days_silent,
    status_flag, actual_pct_complete,
    row_number() OVER (PARTITION BY project_id ORDER BY planned_end_date, task_id) AS overdue_rank
FROM tasks
LEFT JOIN latest USING (task_id)
WHERE planned_end_date < DATE '2025-03-31' AND status_flag IS DISTINCT FROM 'Completed'
