WITH newest AS (
    SELECT *
    FROM project_revisions
    QUALIFY row_number() OVER (
        PARTITION BY project_id ORDER BY revision_date DESC, revision_id DESC
    ) = 1
), differing AS (
    SELECT * EXCLUDE (revision_id, revision_date) FROM newest EXCEPT SELECT * FROM projects
)
SELECT
    project_id, project_name, contractor_name, current_project_status, revised_end_date,
    (revised_end_date - planned_end_date)::INTEGER AS actual_delay_days,
    revision_id,
    CASE
        WHEN project_id NOT IN (SELECT project_id FROM projects) THEN 'inserted'
        WHEN project_id IN (SELECT project_id FROM differing) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (FROM newest UNION ALL BY NAME FROM projects ANTI JOIN newest USING (project_id))
