-- uses: month_ends
WITH states AS (
    SELECT task_id, month_end, planned_pct_complete, actual_pct_complete
    FROM task_progress_updates JOIN month_ends ON update_date <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY task_id, month_end ORDER BY update_date DESC, update_id DESC
    ) = 1
)
SELECT
    project_id,
    month_end,
    sum(task_weight_pct::DECIMAL(20, 2) * ifnull(planned_pct_complete, 0)) / sum(task_weight_pct)
        AS planned_pct,
    sum(task_weight_pct::DECIMAL(20, 2) * ifnull(actual_pct_complete, 0)) / sum(task_weight_pct)
        AS actual_pct,
    if(planned_pct > 0, actual_pct / planned_pct, NULL) AS schedule_index
FROM (SELECT *, unnest((SELECT list(month_end) FROM month_ends)) AS month_end FROM tasks)
LEFT JOIN states USING (task_id, month_end)
WHERE project_id IS NOT NULL AND task_weight_pct > 0
GROUP BY project_id, month_end
