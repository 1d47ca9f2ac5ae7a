-- uses: risk_breakdown, risk_score_v2
WITH decided AS (
    SELECT model_name, project_id, arg_min(band.weight * band.points::HUGEINT, band_id) AS added
    FROM scoring_bands AS band
    JOIN risk_breakdown ON component = metric
    WHERE at_least IS NULL OR at_least <= metric_value
    GROUP BY model_name, project_id, metric
), entries AS (
    SELECT
        unnest((SELECT list(DISTINCT model_name) FROM scoring_bands)) AS model_name,
        project_id,
        risk_category
    FROM risk_score_v2
)
SELECT
    model_name,
    project_id,
    ifnull(sum(added), 0)::DECIMAL(20, 2) AS model_score,
    if(model_score >= 60, 'High Risk', if(model_score >= 35, 'Medium Risk', 'Low Risk'))
        AS model_category,
    model_category <> risk_category AS category_changed
FROM entries
LEFT JOIN decided USING (model_name, project_id)
GROUP BY model_name, project_id, risk_category
