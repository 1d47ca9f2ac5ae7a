-- uses: monthly_risk_history
SELECT
    this.project_id,
    this.month_end,
    prior.risk_score AS previous_score,
    this.risk_score,
    prior.risk_category AS previous_category,
    this.risk_category,
    if(this.risk_score > prior.risk_score, 'up', 'down') AS direction,
    (
        SELECT coalesce(
            date_diff(
                'month',
                max(earlier.month_end) FILTER (earlier.risk_category <> prior.risk_category),
                prior.month_end
            ),
            count(*)
        )::INTEGER
        FROM monthly_risk_history AS earlier
        WHERE earlier.project_id = this.project_id AND earlier.month_end < this.month_end
    ) AS months_in_previous
FROM monthly_risk_history AS this
JOIN monthly_risk_history AS prior
    ON prior.project_id = this.project_id AND last_day(prior.month_end + 1) = this.month_end
WHERE this.risk_category <> prior.risk_category
