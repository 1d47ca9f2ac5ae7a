-- A breadth-first search from all blockers at once.
-- uses: task_links, latest_reports
WITH RECURSIVE waiting(task_id, hops, blocker_task_id) USING KEY (task_id) AS (
    SELECT task_id, 0, task_id FROM latest_reports WHERE status_flag = 'Blocked'
    UNION ALL
    SELECT dst, min(hops) + 1, min(blocker_task_id)
    FROM waiting
    JOIN task_links ON src = task_id
    WHERE NOT EXISTS (FROM recurring.waiting AS seen WHERE seen.task_id = dst)
    GROUP BY dst
)
SELECT task_id, project_id, hops, blocker_task_id FROM waiting JOIN tasks USING (task_id)
