-- uses: risk_score_v2
SELECT
    count(*) AS project_count,
    if(
        count(DISTINCT risk_score) > 1 AND count(DISTINCT actual_delay_days) > 1,
        corr(risk_score, actual_delay_days),
        NULL
    ) AS correlation
FROM risk_score_v2
WHERE actual_delay_days IS NOT NULL
