-- Each task's latest progress report, with all its columns.
SELECT *
FROM task_progress_updates
QUALIFY row_number() OVER (
    PARTITION BY task_id ORDER BY update_date DESC NULLS LAST, update_id DESC
) = 1
