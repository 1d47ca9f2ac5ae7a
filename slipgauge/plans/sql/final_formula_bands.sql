-- The final formula: each metric's weight, and the points for reaching each cut or none.
SELECT
    component, place, weight::DECIMAL(10, 2) AS weight, unnest(cuts) AS cut, unnest(awards) AS award
FROM (VALUES
    ('actual_delay_days', 1, 0.40, [96, 66, 40, 20, NULL]::DOUBLE[], [100, 75, 50, 25, 10]),
    ('blocked_pct', 2, 0.30, [14.4, 12.6, 11.8, 9.0, NULL], [100, 70, 40, 20, 5]),
    ('work_stop_days', 3, 0.20, [80, 74, 62, 54, NULL], [100, 70, 40, 20, 5]),
    ('open_issues', 4, 0.10, [33, 30, 27, 23, NULL], [100, 70, 40, 20, 5])
) AS formula(component, place, weight, cuts, awards)
