-- uses: dim_delay_reasons
SELECT
    *,
    100 * update_count / sum(update_count) OVER (PARTITION BY contractor_name, quarter_start)
        AS share_pct
FROM (
    SELECT
        contractor_name,
        date_trunc('quarter', update_date)::DATE AS quarter_start,
        reason_category,
        count(DISTINCT update_id) AS update_count,
        count(DISTINCT update_id) FILTER (critical_flag = 'Y') AS critical_update_count,
        count(DISTINCT project_id) AS project_count
    FROM task_progress_updates
    JOIN dim_delay_reasons ON reason_code = delay_reason_code
    JOIN projects USING (project_id)
    LEFT JOIN (SELECT task_id, critical_flag FROM tasks) USING (task_id)
    GROUP BY ALL
)
