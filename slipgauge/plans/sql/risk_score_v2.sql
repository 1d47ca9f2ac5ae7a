-- uses: project_risk_metrics, risk_breakdown
SELECT
    *,
    ['Low Risk', 'Medium Risk', 'High Risk'][1 + (risk_score >= 35)::INT + (risk_score >= 60)::INT]
        AS risk_category
FROM project_risk_metrics
JOIN (
    SELECT project_id, sum(contribution)::DECIMAL(10, 2) AS risk_score
    FROM risk_breakdown
    GROUP BY project_id
) USING (project_id)
