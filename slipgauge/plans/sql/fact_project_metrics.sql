-- Means are cut to 11 places before rounding, so that a tie held in a double is seen as one.
-- uses: dim_projects, task_counts, task_progress_summary, delay_reason_counts, issue_counts
-- uses: weather_counts, dependency_counts, risk_score_v2
SELECT
    project_id, project_name, project_type, client_type, state, city, contractor_name,
    consultant_name, current_project_status, actual_delay_days, delay_percentage,
    contract_duration_days, project_value_cr,
    ifnull(total_tasks, 0) AS total_tasks,
    ifnull(critical_tasks, 0) AS critical_tasks_count,
    TRY_CAST(ifnull(avg_completion, 0)::DECIMAL(38, 11) AS DECIMAL(10, 2)) AS avg_completion_pct,
    TRY_CAST(ifnull(avg_velocity, 0)::DECIMAL(38, 11) AS DECIMAL(10, 3)) AS avg_progress_velocity,
    ifnull(blocked_count, 0) AS blocked_tasks_count,
    ifnull(completed_count, 0) AS completed_tasks_count,
    ifnull(in_progress_count, 0) AS in_progress_tasks_count,
    ifnull(material_delays, 0) AS material_delay_count,
    ifnull(labour_delays, 0) AS labour_shortage_count,
    ifnull(weather_delays, 0) AS weather_impact_count,
    ifnull(approval_delays, 0) AS approval_pending_count,
    ifnull(total_issues, 0) AS total_issues,
    ifnull(high_severity_issues, 0) AS high_severity_issues,
    ifnull(open_issues, 0) AS open_issues,
    TRY_CAST(ifnull(avg_approval_delay, 0)::DECIMAL(38, 11) AS DECIMAL(10, 2))
        AS avg_approval_delay_days,
    ifnull(ncr_count, 0) AS ncr_count,
    ifnull(rfi_count, 0) AS rfi_count,
    ifnull(safety_count, 0) AS safety_count,
    ifnull(work_stop_days, 0) AS work_stop_days,
    ifnull(severe_weather_days, 0) AS severe_weather_days,
    TRY_CAST(ifnull(avg_rainfall, 0)::DECIMAL(38, 11) AS DECIMAL(10, 2)) AS avg_rainfall,
    ifnull(critical_dependencies, 0) AS critical_dependencies,
    risk_score,
    risk_category
FROM dim_projects
JOIN (SELECT project_id, risk_score, risk_category FROM risk_score_v2) USING (project_id)
LEFT JOIN task_counts USING (project_id)
LEFT JOIN task_progress_summary USING (project_id)
LEFT JOIN delay_reason_counts USING (project_id)
LEFT JOIN issue_counts USING (project_id)
LEFT JOIN weather_counts USING (project_id)
LEFT JOIN dependency_counts USING (project_id)
