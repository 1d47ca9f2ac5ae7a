-- uses: final_formula_bands, risk_breakdown
SELECT
    component AS metric,
    count(metric_value) AS value_count,
    quantile_cont(metric_value, 0.10) AS p10,
    quantile_cont(metric_value, 0.25) AS p25,
    quantile_cont(metric_value, 0.50) AS p50,
    quantile_cont(metric_value, 0.75) AS p75
FROM (SELECT DISTINCT component FROM final_formula_bands)
LEFT JOIN risk_breakdown USING (component)
GROUP BY component
