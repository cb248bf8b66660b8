-- uses: audiences
SELECT event_id, segment, match_id, count(*) AS users, count(*) FILTER (notification_level = 'NONE') AS muted
FROM (SELECT *, unnest(segments || ['ANY']) AS segment FROM audiences)
GROUP BY ALL
