-- uses: risk_score_v1, risk_score_v2
SELECT
    project_id,
    earlier.risk_score AS old_score,
    earlier.risk_category AS old_category,
    later.risk_score,
    later.risk_category
FROM risk_score_v1 AS earlier
JOIN risk_score_v2 AS later USING (project_id)
