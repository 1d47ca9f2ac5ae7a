-- uses: risk_score_v2
SELECT
    min(risk_score) AS lowest_risk,
    avg(risk_score)::DECIMAL(38, 11)::DECIMAL(10, 1) AS average_risk,
    max(risk_score) AS highest_risk,
    (highest_risk - lowest_risk)::DECIMAL(10, 2) AS score_range
FROM risk_score_v2
