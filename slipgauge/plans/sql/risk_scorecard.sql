-- uses: scored_projects
SELECT
    project_id, project_name, actual_delay_days,
    blocked_pct::DECIMAL(38, 11)::DECIMAL(10, 1) AS blocked_pct,
    work_stop_days, open_issues, risk_score, risk_category
FROM scored_projects
ORDER BY risk_score DESC, project_id
