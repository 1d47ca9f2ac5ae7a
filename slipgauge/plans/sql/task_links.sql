-- The links between two different tasks of the plan.
SELECT DISTINCT predecessor_task_id AS src, successor_task_id AS dst
FROM task_dependencies
WHERE predecessor_task_id <> successor_task_id
    AND predecessor_task_id IN (SELECT task_id FROM tasks)
    AND successor_task_id IN (SELECT task_id FROM tasks)
