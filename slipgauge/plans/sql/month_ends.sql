-- The month ends of the default reporting period.
SELECT last_day(first_day) AS month_end
FROM generate_series(DATE '2022-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS months(first_day)
