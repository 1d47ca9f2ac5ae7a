-- uses: monthly_risk_history
SELECT
    project_id, horizon_days, current_score,
    least(100, greatest(0, current_score + slope * horizon_days)) AS projected_score
FROM (
    SELECT
        project_id,
        unnest([30, 60, 90]) AS horizon_days,
        arg_max(risk_score, month_end) AS current_score,
        if(count(*) > 1, regr_slope(risk_score, month_end - DATE '2025-03-31'), 0) AS slope
    FROM monthly_risk_history
    WHERE month_end >= DATE '2024-10-31'
    GROUP BY project_id
)
