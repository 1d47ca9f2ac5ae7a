WITH seen AS (
    SELECT unnest([start_date, planned_end_date, revised_end_date]) AS seen_on FROM projects
    UNION ALL SELECT unnest([planned_start_date, planned_end_date]) FROM tasks
    UNION ALL SELECT unnest([update_date, actual_start_date]) FROM task_progress_updates
    UNION ALL SELECT reported_date FROM issues_ncr_rfi
    UNION ALL SELECT weather_date FROM weather_log
), calendar AS (
    SELECT
        unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM seen
)
SELECT
    calendar_date,
    year(calendar_date)::INTEGER AS year,
    quarter(calendar_date)::INTEGER AS quarter,
    month(calendar_date)::INTEGER AS month,
    day(calendar_date)::INTEGER AS day,
    isodow(calendar_date)::INTEGER AS iso_weekday
FROM calendar
