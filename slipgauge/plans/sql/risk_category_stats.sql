-- uses: risk_score_v2
SELECT
    risk_category,
    count(*) AS project_count,
    min(risk_score)::DECIMAL(10, 1) AS min_risk,
    avg(risk_score)::DECIMAL(38, 11)::DECIMAL(10, 1) AS avg_risk,
    max(risk_score)::DECIMAL(10, 1) AS max_risk
FROM risk_score_v2
GROUP BY ALL
