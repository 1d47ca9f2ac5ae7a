-- uses: scored_projects
SELECT
    grouping(state, project_type, client_type)::INTEGER AS rolled_up,
    state, project_type, client_type,
    count(*) AS total_projects,
    avg(risk_score) AS avg_risk_score,
    count(*) FILTER (risk_category = 'High Risk') AS high_risk_projects,
    ifnull(sum(project_value_cr) FILTER (risk_category = 'High Risk'), 0)::DECIMAL(20, 2)
        AS high_risk_value_cr
FROM scored_projects
GROUP BY CUBE (state, project_type, client_type)
HAVING count(*) > 0
