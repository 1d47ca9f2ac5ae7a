SELECT
    project_id,
    count(*) AS claims,
    count(*) FILTER (stops > 0) AS supported_claims,
    count(*) FILTER (readings > 0 AND stops = 0) AS unsupported_claims,
    count(*) FILTER (readings = 0) AS unlogged_claims,
    100 * supported_claims / claims AS supported_pct
FROM (
    SELECT
        claim.project_id,
        count(weather_id) AS readings,
        count(*) FILTER (work_stop_flag = 'Y') AS stops
    FROM task_progress_updates AS claim
    LEFT JOIN weather_log
        ON weather_log.project_id = claim.project_id
        AND weather_date BETWEEN update_date - 6 AND update_date
    WHERE delay_reason_code = 'Weather Impact'
        AND claim.project_id IS NOT NULL
        AND update_date IS NOT NULL
    GROUP BY update_id, claim.project_id
)
GROUP BY project_id
