-- uses: fact_task_progress
SELECT DISTINCT
    update_id, logged.task_id, logged.project_id, logged.update_date,
    logged.actual_finish_date AS found_value
FROM task_progress_updates AS logged
JOIN fact_task_progress AS cleaned USING (update_id)
WHERE logged.actual_finish_date <> '' AND cleaned.actual_finish_date IS NULL
