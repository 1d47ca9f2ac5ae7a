-- uses: scored_projects
SELECT
    contractor_name,
    count(*) AS total_projects,
    avg(actual_delay_days)::DECIMAL(38, 11)::DECIMAL(10, 1) AS avg_delay_days,
    avg(risk_score)::DECIMAL(38, 11)::DECIMAL(10, 1) AS avg_risk_score,
    count(*) FILTER (current_project_status = 'Delayed') AS delayed_projects
FROM scored_projects
GROUP BY ALL
