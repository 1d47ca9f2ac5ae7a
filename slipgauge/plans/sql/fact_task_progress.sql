-- Rounding is done on whole hundredths, because DuckDB divides decimals as doubles.
SELECT
    update_id, task_id, project_id, update_date, planned_pct_complete, actual_pct_complete,
    actual_start_date,
    if(
        regexp_full_match(actual_finish_date, '\d{4}-\d\d-\d\d') AND actual_finish_date >= '0001',
        TRY_CAST(actual_finish_date AS DATE),
        NULL
    ) AS actual_finish_date,
    status_flag, delay_reason_code, remarks,
    TRY_CAST((actual - planned) * 0.01 AS DECIMAL(10, 2)) AS progress_variance,
    TRY_CAST(
        sign(actual) * ((2000 * abs(actual) + planned) // if(planned > 0, 2 * planned, NULL))
        * 0.001 AS DECIMAL(10, 3)
    ) AS progress_velocity,
    (update_date - actual_start_date)::INTEGER AS days_since_start,
    coalesce(actual >= 10000, false)::TINYINT AS is_completed,
    coalesce(actual < planned, false)::TINYINT AS is_delayed
FROM (
    SELECT DISTINCT
        *,
        (actual_pct_complete * 100)::BIGINT AS actual,
        (planned_pct_complete * 100)::BIGINT AS planned
    FROM task_progress_updates
)
