-- uses: task_links
WITH RECURSIVE joined(task_id, origin) AS (
    SELECT task_id, task_id FROM tasks
    UNION
    SELECT dst, origin
    FROM joined
    JOIN (SELECT src, dst FROM task_links UNION SELECT dst, src FROM task_links) ON src = task_id
    WHERE origin < dst
)
SELECT
    task_id,
    network_id,
    count(*) OVER network AS network_tasks,
    count(DISTINCT project_id) OVER network AS network_projects
FROM (SELECT task_id, min(origin) AS network_id FROM joined GROUP BY task_id)
JOIN tasks USING (task_id)
WINDOW network AS (PARTITION BY network_id)
