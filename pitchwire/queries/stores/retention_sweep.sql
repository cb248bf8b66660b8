-- uses: first_copies
WITH stored_rows AS (
    SELECT unnest(['ANALYTICS', 'WARM', 'LATENCY']) AS store,
           unnest([strftime(utc, '%Y%m'), strftime(utc, '%Y%m'), strftime(utc, '%Y%m%d')])::INTEGER AS partition_value,
           unnest([utc::DATE + INTERVAL 365 DAY, utc + INTERVAL 90 DAY, utc + INTERVAL 30 DAY])
               <= TIMESTAMP '2026-03-01' AS expired
    FROM (SELECT timezone('UTC', occurred_at) AS utc FROM first_copies)
)
SELECT store, partition_value, count(*) FILTER (NOT expired) AS kept_rows, count(*) FILTER (expired) AS expired_rows,
       CASE WHEN kept_rows = 0 THEN 'DROP' WHEN expired_rows = 0 THEN 'KEEP' ELSE 'TRIM' END AS action
FROM stored_rows
GROUP BY store, partition_value
