-- uses: risk_score_v1, risk_score_v2
SELECT 'v1' AS formula, risk_category, count(*) AS project_count FROM risk_score_v1 GROUP BY ALL
UNION ALL
SELECT 'v2', risk_category, count(*) FROM risk_score_v2 GROUP BY ALL
