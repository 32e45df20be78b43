WITH tasks AS (
    SELECT *
    FROM (VALUES (1, 'ingest_data'), (2, 'clean_data'), (3, 'load_oltp'), (4, 'load_dwh'), (5, 'pipeline_execution'))
        AS listed (position, task_name)
), entries AS (
    SELECT * FROM job_logs SEMI JOIN tasks USING (task_name) WHERE run_id != 'manual_run'
), runs AS (
    SELECT run_id, count(*) FILTER (status = 'FAILED') AS failed_entries, max(log_time) AS last_log_time
    FROM entries GROUP BY run_id
), states AS (
    SELECT run_id, task_name, last(status ORDER BY log_time, log_id) AS state FROM entries GROUP BY ALL
)
SELECT run_id, task_name AS resume_task, if(state IS NULL, 'NOT_LOGGED', 'FAILED') AS reason, failed_entries,
       last_log_time
FROM (SELECT * FROM runs, tasks) LEFT JOIN states USING (run_id, task_name)
WHERE state IS DISTINCT FROM 'SUCCESS'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY position) = 1
