-- Once drained, the stream holds what the batch job builds.
-- uses: fact_task_progress
SELECT * FROM fact_task_progress
