WITH RECURSIVE leads_to(src, dst) AS (
    SELECT predecessor_task_id, successor_task_id FROM task_dependencies
    UNION
    SELECT src, successor_task_id FROM leads_to JOIN task_dependencies ON predecessor_task_id = dst
)
SELECT there.src AS task_id, min(there.dst) AS cycle_id, count(*) AS cycle_size
FROM leads_to AS there
JOIN leads_to AS back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
