-- uses: fact_project_metrics, project_risk_metrics
WITH candidates AS (
    SELECT
        m.* EXCLUDE (project_id), avg_progress_velocity, avg_completion_pct,
        material_delay_count + labour_shortage_count AS resource_delays
    FROM project_risk_metrics AS m
    JOIN fact_project_metrics USING (project_id)
    -- A row of nulls keeps every metric listed when there are no projects.
    UNION ALL BY NAME SELECT NULL AS open_issues
)
SELECT
    metric,
    count(value) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    100 * stddev_value / nullif(mean_value, 0) AS cv_pct
FROM (SELECT COLUMNS(*)::DOUBLE FROM candidates)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
GROUP BY metric
