WITH daily AS (
    SELECT task_id, update_date, actual_pct_complete AS pct
    FROM task_progress_updates
    WHERE task_id IS NOT NULL AND update_date IS NOT NULL AND actual_pct_complete IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id, update_date ORDER BY update_id DESC) = 1
), fitted AS (
    SELECT
        task_id,
        max(update_date) AS last_date,
        arg_max(pct, update_date) AS last_pct,
        count(*) AS report_count,
        regr_slope(pct, update_date - DATE '2022-01-01') AS slope
    FROM daily
    GROUP BY task_id
)
SELECT
    * EXCLUDE (slope),
    if(abs(slope) < 1e-9, 0, slope) AS pct_per_day,
    least(100, greatest(0, last_pct + 30 * pct_per_day)) AS pct_in_30,
    least(100, greatest(0, last_pct + 60 * pct_per_day)) AS pct_in_60,
    least(100, greatest(0, last_pct + 90 * pct_per_day)) AS pct_in_90
FROM fitted
WHERE report_count >= 3 AND last_pct < 100
