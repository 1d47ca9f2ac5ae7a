-- uses: project_risk_metrics, delay_reason_counts, task_progress_summary
WITH measured AS (
    SELECT
        m.*,
        ifnull(material_delays + labour_delays, 0) AS resource_delays,
        round(ifnull(avg_velocity, 1), 12) AS velocity
    FROM project_risk_metrics AS m
    LEFT JOIN delay_reason_counts USING (project_id)
    LEFT JOIN task_progress_summary USING (project_id)
), bands AS (
    -- The first formula: each metric's weight, and the points for passing each cut or none.
    SELECT component, weight, unnest(cuts) AS cut, unnest(awards) AS award
    FROM (VALUES
        ('actual_delay_days', 0.25, [90, 60, 30, 0, NULL]::DOUBLE[], [25, 20, 15, 10, 0]),
        ('blocked_pct', 0.20, [30, 20, 10, NULL], [20, 15, 10, 5]),
        ('open_issues', 0.20, [20, 10, 5, NULL], [20, 15, 10, 5]),
        ('resource_delays', 0.15, [100, 50, NULL], [15, 10, 5]),
        ('work_stop_days', 0.10, [100, 50, 20, NULL], [10, 7, 5, 2]),
        ('velocity', 0.10, [0.7, 0.85, 1, NULL], [10, 7, 5, 2])
    ) AS formula(component, weight, cuts, awards)
), contributions AS (
    SELECT project_id, max(award * weight) AS contribution
    FROM (
        FROM measured UNPIVOT INCLUDE NULLS (value FOR component IN (COLUMNS(* EXCLUDE project_id)))
    )
    JOIN bands USING (component)
    WHERE cut IS NULL OR if(component = 'velocity', value < cut, value > cut)
    GROUP BY project_id, component
)
SELECT
    project_id,
    sum(contribution)::DECIMAL(10, 2) AS risk_score,
    ['Low Risk', 'Medium Risk', 'High Risk'][1 + (risk_score > 30)::INT + (risk_score > 60)::INT]
        AS risk_category
FROM contributions
GROUP BY project_id
