SELECT
    row_number() OVER (ORDER BY delay_reason_code) AS reason_id,
    delay_reason_code AS reason_code,
    delay_reason_code AS reason_description,
    -- The category of each delay reason.
    CASE delay_reason_code
        WHEN 'Material Delay' THEN 'Supply Chain'
        WHEN 'Labour Shortage' THEN 'Resource'
        WHEN 'Weather Impact' THEN 'External'
        WHEN 'Approval Pending' THEN 'Administrative'
        ELSE 'Other'
    END AS reason_category
FROM task_progress_updates
GROUP BY delay_reason_code
HAVING delay_reason_code <> 'None'
