SELECT project_id, count(*) FILTER (critical_dependency_flag = 'Y') AS critical_dependencies
FROM task_dependencies
GROUP BY project_id
