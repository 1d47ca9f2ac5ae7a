-- uses: scored_projects
SELECT
    project_id, project_name, risk_score, risk_category, actual_delay_days, current_project_status
FROM scored_projects
ORDER BY risk_score DESC, project_id
LIMIT 10
