SELECT
    count(DISTINCT issue_id) AS total_issues,
    count(DISTINCT issue_id) FILTER (issue_status = 'Open') AS open_issues,
    count(DISTINCT issue_id) FILTER (severity = 'High') AS high_severity
FROM issues_ncr_rfi
