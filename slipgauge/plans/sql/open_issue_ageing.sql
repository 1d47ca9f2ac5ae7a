SELECT
    contractor_name,
    issue_type,
    CASE
        WHEN days > 365 THEN 'over 365'
        WHEN days > 90 THEN '91-365'
        WHEN days > 30 THEN '31-90'
        WHEN days <= 30 THEN '0-30'
        ELSE 'undated'
    END AS age_band,
    count(*) AS open_issues,
    count(*) FILTER (severity = 'High') AS high_severity_issues,
    max(days)::INTEGER AS oldest_days
FROM (SELECT DISTINCT *, DATE '2025-03-31' - reported_date AS days FROM issues_ncr_rfi)
JOIN projects USING (project_id)
WHERE issue_status = 'Open'
GROUP BY ALL
