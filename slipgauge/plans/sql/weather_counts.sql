SELECT
    project_id,
    count(*) FILTER (work_stop_flag = 'Y') AS work_stop_days,
    count(*) FILTER (weather_severity = 'Severe') AS severe_weather_days,
    avg(rainfall_mm) AS avg_rainfall
FROM (SELECT DISTINCT * FROM weather_log)
GROUP BY project_id
