WITH logged AS (
    SELECT project_id, min(weather_date) AS first_reading
    FROM weather_log
    GROUP BY ALL
), due AS (
    SELECT
        project_id,
        unnest(generate_series(
            ifnull(start_date, first_reading),
            least(ifnull(revised_end_date, planned_end_date), DATE '2025-03-31'),
            INTERVAL 1 DAY
        ))::DATE AS weather_date
    FROM projects LEFT JOIN logged USING (project_id)
), missing AS (
    SELECT
        *,
        weather_date - (row_number() OVER (PARTITION BY project_id ORDER BY weather_date))::INTEGER
            AS run
    FROM due ANTI JOIN weather_log USING (project_id, weather_date)
)
SELECT
    project_id,
    min(weather_date) AS first_missing,
    max(weather_date) AS last_missing,
    count(*)::INTEGER AS missing_days
FROM missing
GROUP BY project_id, run
