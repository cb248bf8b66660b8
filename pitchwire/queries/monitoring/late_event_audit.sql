-- uses: arrivals
WITH lags AS (
    SELECT match_id, greatest(date_sub('millisecond', occurred_at, frontier), 0) AS lag_ms,
           unnest(['odds', 'notifications', 'enrichment', 'analytics']) AS job,
           unnest([1000, 2000, 3000, 5000]) AS allowance_ms
    FROM arrivals
)
SELECT match_id, job, count(*) AS events, count(*) FILTER (lag_ms > allowance_ms) AS late_events,
       max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY ALL
