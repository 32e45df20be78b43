WITH entries AS (
    SELECT run_id, task_name, status, execution_date, log_time, min(log_id) AS log_id
    FROM job_logs WHERE run_id != 'manual_run' GROUP BY ALL
), timed AS (
    SELECT *,
           epoch_us(log_time) - lag(epoch_us(log_time)) OVER (PARTITION BY run_id ORDER BY log_time, log_id) AS micros
    FROM entries
)
SELECT strftime(execution_date, '%Y_%m') AS run_month, task_name, count(*) AS entry_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       count(DISTINCT run_id) FILTER (status = 'FAILED') AS runs_with_failure,
       median(micros) FILTER (status = 'SUCCESS') / 1e6 AS median_seconds
FROM timed
GROUP BY ALL
