-- The list holds the issue severities in the order of their scores.
SELECT DISTINCT
    * EXCLUDE (resolved_date),
    coalesce(issue_status = 'Open', false)::TINYINT AS is_open,
    coalesce(list_position(['Low', 'Medium', 'High'], severity), 0) AS severity_score
FROM issues_ncr_rfi
