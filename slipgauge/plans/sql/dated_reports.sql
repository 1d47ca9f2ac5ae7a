-- The reports that have a task and a date, each once, numbered in their task's order.
SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY update_date, update_id) AS report_no
FROM (SELECT DISTINCT * FROM task_progress_updates)
WHERE task_id IS NOT NULL AND update_date IS NOT NULL
