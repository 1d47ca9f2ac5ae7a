-- Every project with the four metrics of the final formula.
-- uses: task_counts, task_progress_summary, issue_counts, weather_counts
SELECT
    project_id,
    (revised_end_date - planned_end_date)::INTEGER AS actual_delay_days,
    100 * ifnull(blocked_count, 0) / total_tasks AS blocked_pct,
    ifnull(work_stop_days, 0) AS work_stop_days,
    ifnull(open_issues, 0) AS open_issues
FROM projects
LEFT JOIN task_counts USING (project_id)
LEFT JOIN task_progress_summary USING (project_id)
LEFT JOIN issue_counts USING (project_id)
LEFT JOIN weather_counts USING (project_id)
