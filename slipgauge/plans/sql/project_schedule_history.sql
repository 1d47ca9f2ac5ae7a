WITH daily AS (
    SELECT *, [revised_end_date::VARCHAR, current_project_status, contractor_name] AS tracked
    FROM project_revisions
    QUALIFY row_number() OVER (PARTITION BY project_id, revision_date ORDER BY revision_id DESC) = 1
), openings AS (
    SELECT *
    FROM daily
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY project_id ORDER BY revision_date)
)
SELECT
    project_id,
    (row_number() OVER versions)::INTEGER AS version_no,
    revision_date AS valid_from,
    lead(revision_date) OVER versions AS valid_to,
    revised_end_date, current_project_status, contractor_name
FROM openings
WINDOW versions AS (PARTITION BY project_id ORDER BY revision_date)
