WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY stage) AS stage_rows,
           count(*) OVER (PARTITION BY stage, status, error_message) AS message_rows
    FROM event_processing_log
)
SELECT stage, status, count(*) AS log_rows, count(DISTINCT event_id) AS events,
       count(*) / max(stage_rows) AS stage_share, avg(processing_time_ms) AS mean_ms,
       max(processing_time_ms) AS max_ms, count(*) FILTER (error_message != '') AS with_error,
       first(error_message ORDER BY message_rows DESC, error_message) FILTER (error_message != '') AS top_error
FROM counted
GROUP BY stage, status
