-- Points rise with the cuts, so the first band that matches is the one with the most points.
-- uses: project_risk_metrics, final_formula_bands
SELECT
    project_id, component, metric_value, max(award) AS points, weight,
    (max(award) * weight)::DECIMAL(10, 2) AS contribution
FROM (
    FROM project_risk_metrics UNPIVOT INCLUDE NULLS (
        metric_value FOR component IN (actual_delay_days, blocked_pct, work_stop_days, open_issues)
    )
)
JOIN final_formula_bands USING (component)
WHERE cut IS NULL OR metric_value >= cut
GROUP BY project_id, component, metric_value, weight
