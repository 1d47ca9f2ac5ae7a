-- The project master with each project's metrics, score and category.
-- uses: risk_score_v2
SELECT * FROM projects JOIN risk_score_v2 USING (project_id)
