-- uses: latest_reports
SELECT
    project_id,
    avg(actual_pct_complete) AS avg_completion,
    avg(actual_pct_complete / planned_pct_complete) FILTER (planned_pct_complete > 0)
        AS avg_velocity,
    count(*) FILTER (status_flag = 'Blocked') AS blocked_count,
    count(*) FILTER (status_flag = 'Completed') AS completed_count,
    count(*) FILTER (status_flag = 'In Progress') AS in_progress_count
FROM latest_reports
GROUP BY project_id
