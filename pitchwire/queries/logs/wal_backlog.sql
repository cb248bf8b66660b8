-- uses: wal_entries
WITH states AS (
    SELECT *, (bool_or(status = 'PENDING') OVER so_far AND NOT bool_or(status = 'ACKNOWLEDGED') OVER so_far)::INTEGER
              AS owed
    FROM wal_entries
    WINDOW so_far AS (PARTITION BY gateway_id, event_id ORDER BY line_id)
), steps AS (
    SELECT line_id, owed - lag(owed, 1, 0) OVER (PARTITION BY gateway_id, event_id ORDER BY line_id) AS step FROM states
), backlogs AS (
    SELECT *, coalesce(sum(step) OVER (PARTITION BY gateway_id ORDER BY line_id), 0)::BIGINT AS backlog
    FROM wal_lines LEFT JOIN steps USING (line_id)
)
SELECT gateway_id, count(*) AS lines, count(*) - count(step) AS skipped_lines, max(backlog) AS peak_pending,
       first(line_id ORDER BY backlog DESC, line_id) FILTER (backlog > 0) AS peak_line_id,
       last(backlog ORDER BY line_id) AS final_pending,
       CASE WHEN peak_pending > 5000 THEN 'FAILOVER' WHEN peak_pending >= 1000 THEN 'RED'
            WHEN peak_pending >= 100 THEN 'YELLOW' ELSE 'GREEN' END AS level
FROM backlogs
GROUP BY gateway_id
