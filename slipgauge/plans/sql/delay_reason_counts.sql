SELECT
    project_id,
    count(DISTINCT update_id) FILTER (delay_reason_code = 'Material Delay') AS material_delays,
    count(DISTINCT update_id) FILTER (delay_reason_code = 'Labour Shortage') AS labour_delays,
    count(DISTINCT update_id) FILTER (delay_reason_code = 'Weather Impact') AS weather_delays,
    count(DISTINCT update_id) FILTER (delay_reason_code = 'Approval Pending') AS approval_delays
FROM task_progress_updates
GROUP BY project_id
