-- uses: metric_variability, risk_breakdown
WITH shares AS (
    SELECT
        metric AS component,
        ifnull(ifnull(abs(cv_pct), 0) / nullif(sum(abs(cv_pct)) OVER (), 0), 0.25) AS share
    FROM metric_variability
    WHERE metric IN ('actual_delay_days', 'blocked_pct', 'work_stop_days', 'open_issues')
)
SELECT
    project_id,
    max(share) FILTER (component = 'actual_delay_days') AS delay_weight,
    max(share) FILTER (component = 'blocked_pct') AS blocked_weight,
    max(share) FILTER (component = 'work_stop_days') AS stop_weight,
    max(share) FILTER (component = 'open_issues') AS issue_weight,
    sum(share * points) AS weighted_score,
    sum(contribution)::DECIMAL(10, 2) AS risk_score
FROM risk_breakdown
JOIN shares USING (component)
GROUP BY project_id
