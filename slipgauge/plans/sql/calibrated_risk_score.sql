-- uses: final_formula_bands, risk_breakdown, percentile_thresholds, risk_score_v2
WITH awards AS (
    SELECT component, list(award ORDER BY award) AS rising FROM final_formula_bands GROUP BY ALL
), calibrated AS (
    SELECT
        project_id,
        sum(weight * rising[1 + len(
            [cut FOR cut IN [p10, p25, p50, p75] IF round(metric_value, 6) >= round(cut, 6)]
        )])::DECIMAL(10, 2) AS calibrated_score
    FROM risk_breakdown
    JOIN awards USING (component)
    JOIN percentile_thresholds ON metric = component
    GROUP BY project_id
)
SELECT
    project_id, risk_score, risk_category, calibrated_score,
    if(calibrated_score >= 60, 'High Risk', if(calibrated_score >= 35, 'Medium Risk', 'Low Risk'))
        AS calibrated_category
FROM risk_score_v2
JOIN calibrated USING (project_id)
