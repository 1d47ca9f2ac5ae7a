-- uses: dim_date, fact_task_progress, fact_issues, fact_weather_impact
WITH daily AS (
    SELECT
        *,
        (SELECT count(*) FROM fact_task_progress WHERE update_date = calendar_date) AS update_count,
        (SELECT count(*) FROM fact_task_progress
            WHERE update_date = calendar_date AND is_delayed = 1) AS delayed_updates,
        (SELECT count(*) FROM fact_issues WHERE reported_date = calendar_date) AS issue_count,
        (SELECT count(*) FROM fact_issues
            WHERE reported_date = calendar_date AND severity_score = 3) AS high_severity_issues,
        (SELECT count(*) FROM fact_weather_impact WHERE weather_date = calendar_date)
            AS weather_readings,
        (SELECT count(*) FROM fact_weather_impact
            WHERE weather_date = calendar_date AND work_stopped = 1) AS work_stops
    FROM dim_date
)
SELECT
    *,
    (sum(delayed_updates) OVER this_year)::BIGINT AS ytd_delayed_updates,
    (sum(issue_count) OVER this_year)::BIGINT AS ytd_issue_count,
    (sum(work_stops) OVER this_year)::BIGINT AS ytd_work_stops
FROM daily
WINDOW this_year AS (PARTITION BY year ORDER BY calendar_date)
