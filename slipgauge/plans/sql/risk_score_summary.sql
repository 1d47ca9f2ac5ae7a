-- uses: risk_score_v1, risk_score_v2
SELECT
    'v1' AS formula, count(*) AS total_projects, avg(risk_score) AS average_risk_score,
    min(risk_score) AS lowest_risk, max(risk_score) AS highest_risk
FROM risk_score_v1
UNION ALL
SELECT 'v2', count(*), avg(risk_score), min(risk_score), max(risk_score) FROM risk_score_v2
