-- uses: monthly_risk_history
SELECT
    earlier.risk_category,
    count(*) AS project_months,
    avg(later.actual_delay_days - earlier.actual_delay_days) AS avg_further_slip_days,
    100 * avg((later.actual_delay_days > earlier.actual_delay_days)::INT) AS slipped_pct
FROM monthly_risk_history AS earlier
JOIN monthly_risk_history AS later
    ON later.project_id = earlier.project_id
    AND later.month_end = last_day(earlier.month_end + INTERVAL 3 MONTH)
WHERE earlier.actual_delay_days IS NOT NULL AND later.actual_delay_days IS NOT NULL
GROUP BY earlier.risk_category
