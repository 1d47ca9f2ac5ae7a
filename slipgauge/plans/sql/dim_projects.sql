-- Rounding is done on whole numbers, because DuckDB divides decimals as doubles.
SELECT
    project_id, project_name, project_type, client_type, state, city, contractor_name,
    consultant_name, start_date, planned_end_date, revised_end_date, contract_duration_days,
    project_value_cr, current_project_status,
    (revised_end_date - planned_end_date)::INTEGER AS actual_delay_days,
    (revised_end_date - start_date)::INTEGER AS actual_duration_days,
    TRY_CAST(
        sign(actual_delay_days) * sign(contract)
        * ((20000 * abs(actual_delay_days::BIGINT) + abs(contract)) // (2 * abs(contract))) * 0.01
        AS DECIMAL(10, 2)
    ) AS delay_percentage
FROM (SELECT *, nullif(contract_duration_days, 0)::BIGINT AS contract FROM projects)
