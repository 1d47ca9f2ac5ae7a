-- Once drained, the stream holds what the batch job reports.
-- uses: critical_path_risk
SELECT * FROM critical_path_risk
