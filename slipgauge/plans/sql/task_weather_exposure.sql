SELECT
    task_id,
    tasks.project_id,
    count(weather_date) AS logged_days,
    count(*) FILTER (stopped) AS stop_days,
    ifnull(sum(rain), 0)::DECIMAL(20, 2) AS total_rainfall_mm
FROM tasks
LEFT JOIN (
    SELECT
        project_id, weather_date, bool_or(work_stop_flag = 'Y') AS stopped, max(rainfall_mm) AS rain
    FROM weather_log
    GROUP BY ALL
) AS daily
    ON daily.project_id = tasks.project_id
    AND weather_date BETWEEN planned_start_date AND planned_end_date
GROUP BY task_id, tasks.project_id
