-- uses: project_risk_summary, contractor_performance, location_risk, critical_path_risk
SELECT 'vw_ProjectRiskSummary' AS view_name, * FROM project_risk_summary
UNION ALL BY NAME
SELECT 'vw_ContractorPerformance' AS view_name, * FROM contractor_performance
UNION ALL BY NAME
SELECT 'vw_LocationRisk' AS view_name, * FROM location_risk
UNION ALL BY NAME
SELECT 'vw_CriticalPathRisk' AS view_name, * FROM critical_path_risk
