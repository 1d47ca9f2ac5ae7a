-- uses: task_links, latest_reports
WITH RECURSIVE states AS (
    SELECT task_id, tasks.project_id, critical_flag, status_flag
    FROM tasks
    LEFT JOIN latest_reports USING (task_id)
), reached(blocker, blocker_project, task_id) AS (
    SELECT task_id, project_id, task_id FROM states WHERE status_flag = 'Blocked'
    UNION
    SELECT blocker, blocker_project, dst FROM reached JOIN task_links ON src = task_id
)
SELECT
    blocker AS task_id,
    blocker_project AS project_id,
    count(*) - 1 AS downstream_tasks,
    count(*) FILTER (states.task_id <> blocker AND critical_flag = 'Y') AS downstream_critical,
    count(*) FILTER (status_flag IS DISTINCT FROM 'Completed') - 1 AS downstream_unfinished
FROM reached
JOIN states ON states.task_id = reached.task_id
GROUP BY blocker, blocker_project
