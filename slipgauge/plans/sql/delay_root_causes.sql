-- uses: dim_delay_reasons
SELECT
    reason_code,
    reason_category,
    count(DISTINCT update_id) AS update_count,
    count(DISTINCT task_id) AS task_count,
    100 * count(DISTINCT update_id) / sum(count(DISTINCT update_id)) OVER () AS share_pct
FROM task_progress_updates
JOIN dim_delay_reasons ON reason_code = delay_reason_code
GROUP BY reason_code, reason_category
