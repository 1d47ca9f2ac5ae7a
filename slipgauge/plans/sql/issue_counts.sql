SELECT
    project_id,
    count(*) AS total_issues,
    count(*) FILTER (severity = 'High') AS high_severity_issues,
    count(*) FILTER (issue_status = 'Open') AS open_issues,
    avg(approval_delay_days) AS avg_approval_delay,
    count(*) FILTER (issue_type = 'NCR') AS ncr_count,
    count(*) FILTER (issue_type = 'RFI') AS rfi_count,
    count(*) FILTER (issue_type = 'Safety') AS safety_count
FROM (SELECT DISTINCT * FROM issues_ncr_rfi)
GROUP BY project_id
