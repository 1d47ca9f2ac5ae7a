SELECT project_id, count(*) AS total_tasks, count(*) FILTER (critical_flag = 'Y') AS critical_tasks
FROM tasks
GROUP BY project_id
