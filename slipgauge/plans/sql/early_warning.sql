-- uses: scored_projects, risk_breakdown, final_formula_bands
SELECT
    project_id, project_name, current_project_status, risk_score,
    component AS top_component,
    contribution AS top_contribution,
    coalesce(current_project_status = 'On Track', false)::TINYINT AS reported_on_track
FROM scored_projects
JOIN risk_breakdown USING (project_id)
JOIN (SELECT DISTINCT component, place FROM final_formula_bands) USING (component)
WHERE risk_category = 'High Risk'
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY contribution DESC, place) = 1
