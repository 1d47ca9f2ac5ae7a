-- uses: fact_weather_impact
SELECT
    date_trunc('month', weather_date)::DATE AS month_start,
    weather_severity,
    count(*) AS logged_days,
    sum(work_stopped)::BIGINT AS stop_days,
    sum(heavy_rainfall_flag)::BIGINT AS heavy_rain_days,
    sum(extreme_temp_flag)::BIGINT AS extreme_temp_days,
    avg(rainfall_mm) AS avg_rainfall
FROM fact_weather_impact
GROUP BY ALL
