-- uses: fact_issues
SELECT issue_id, issue_type, severity, issue_status, is_open, severity_score
FROM fact_issues
ORDER BY issue_id
LIMIT 5
