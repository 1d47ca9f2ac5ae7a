SELECT
    task_id, project_id, wbs_level, task_name, task_category, planned_start_date, planned_end_date,
    planned_duration_days, task_weight_pct, critical_flag, baseline_sequence_no
FROM tasks
