-- Everything is counted anew for each month end.
-- uses: month_ends, task_counts, final_formula_bands
WITH blocked AS (
    SELECT project_id, month_end, count(*) FILTER (status_flag = 'Blocked') AS blocked_tasks
    FROM (
        SELECT project_id, month_end, status_flag
        FROM task_progress_updates JOIN month_ends ON update_date <= month_end
        QUALIFY row_number() OVER (
            PARTITION BY task_id, month_end ORDER BY update_date DESC, update_id DESC
        ) = 1
    )
    GROUP BY ALL
), stopped AS (
    SELECT project_id, month_end, count(DISTINCT weather_id) AS stops
    FROM weather_log JOIN month_ends ON weather_date <= month_end
    WHERE work_stop_flag = 'Y'
    GROUP BY ALL
), raised AS (
    SELECT project_id, month_end, count(DISTINCT issue_id) AS issues
    FROM issues_ncr_rfi JOIN month_ends ON reported_date <= month_end
    WHERE issue_status = 'Open'
    GROUP BY ALL
), revised AS (
    SELECT
        project_id, month_end, (revised_end_date - planned_end_date)::INTEGER AS actual_delay_days
    FROM project_revisions JOIN month_ends ON revision_date <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY project_id, month_end ORDER BY revision_date DESC, revision_id DESC
    ) = 1
), measured AS (
    SELECT
        project_id, month_end, actual_delay_days,
        100 * ifnull(blocked_tasks, 0) / total_tasks AS blocked_pct,
        ifnull(stops, 0) AS work_stop_days,
        ifnull(issues, 0) AS open_issues
    FROM projects
    JOIN month_ends ON start_date IS NULL OR start_date <= month_end
    LEFT JOIN task_counts USING (project_id)
    LEFT JOIN blocked USING (project_id, month_end)
    LEFT JOIN stopped USING (project_id, month_end)
    LEFT JOIN raised USING (project_id, month_end)
    LEFT JOIN revised USING (project_id, month_end)
), contributions AS (
    SELECT project_id, month_end, max(award * weight) AS contribution
    FROM (
        FROM measured UNPIVOT INCLUDE NULLS (
            value FOR component IN (actual_delay_days, blocked_pct, work_stop_days, open_issues)
        )
    )
    JOIN final_formula_bands USING (component)
    WHERE cut IS NULL OR value >= cut
    GROUP BY project_id, month_end, component
)
SELECT
    *,
    if(risk_score >= 60, 'High Risk', if(risk_score >= 35, 'Medium Risk', 'Low Risk'))
        AS risk_category
FROM measured
JOIN (
    SELECT project_id, month_end, sum(contribution)::DECIMAL(10, 2) AS risk_score
    FROM contributions
    GROUP BY ALL
) USING (project_id, month_end)
