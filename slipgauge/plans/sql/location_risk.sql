-- uses: scored_projects
SELECT
    state, city,
    count(*) AS total_projects,
    avg(risk_score)::DECIMAL(38, 11)::DECIMAL(10, 1) AS avg_risk_score,
    avg(actual_delay_days)::DECIMAL(38, 11)::DECIMAL(10, 1) AS avg_delay_days,
    count(*) FILTER (risk_score >= 60) AS high_risk_projects
FROM scored_projects
GROUP BY ALL
