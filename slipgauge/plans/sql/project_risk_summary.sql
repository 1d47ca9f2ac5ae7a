-- uses: scored_projects
SELECT
    project_id, project_name, contractor_name, current_project_status, risk_score, risk_category,
    actual_delay_days,
    ['🟢 LOW RISK', '🟡 MEDIUM RISK', '🔴 HIGH RISK'][
        1 + (risk_score > 30)::INT + (risk_score > 60)::INT
    ] AS risk_indicator
FROM scored_projects
ORDER BY risk_score DESC, project_id
