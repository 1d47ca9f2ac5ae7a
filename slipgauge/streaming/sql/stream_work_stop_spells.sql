SELECT
    project_id,
    min(weather_date) AS first_date,
    max(weather_date) AS last_date,
    count(DISTINCT weather_date)::INTEGER AS stop_days
FROM (
    SELECT
        *,
        weather_date - (dense_rank() OVER (PARTITION BY project_id ORDER BY weather_date))::INTEGER
            AS spell
    FROM weather_log
    WHERE work_stop_flag = 'Y' AND project_id IS NOT NULL AND weather_date IS NOT NULL
)
GROUP BY project_id, spell
