-- uses: scored_projects
SELECT
    count(*) AS total_projects,
    sum(project_value_cr)::DECIMAL(20, 2) AS total_value_cr,
    avg(risk_score) AS avg_risk_score,
    avg(actual_delay_days) AS avg_delay_days,
    count(*) FILTER (current_project_status = 'Delayed') AS delayed_projects,
    count(*) FILTER (risk_category = 'High Risk') AS high_risk_projects,
    count(*) FILTER (risk_category = 'Medium Risk') AS medium_risk_projects,
    count(*) FILTER (risk_category = 'Low Risk') AS low_risk_projects
FROM scored_projects
