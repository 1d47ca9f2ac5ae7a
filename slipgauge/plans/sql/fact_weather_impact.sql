-- The list holds the weather severities in the order of their scores.
SELECT DISTINCT
    *,
    coalesce(work_stop_flag = 'Y', false)::TINYINT AS work_stopped,
    coalesce(list_position(['Normal', 'Moderate', 'Severe'], weather_severity), 1)
        AS severity_score,
    coalesce(rainfall_mm > 100, false)::TINYINT AS heavy_rainfall_flag,
    coalesce(temperature_c NOT BETWEEN 5 AND 40, false)::TINYINT AS extreme_temp_flag
FROM weather_log
