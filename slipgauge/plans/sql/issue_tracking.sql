-- uses: fact_issues
SELECT
    issue_type,
    severity,
    count(*) AS total_issues,
    sum(is_open)::BIGINT AS open_issues,
    avg(approval_delay_days) AS avg_approval_delay
FROM fact_issues
GROUP BY ALL
