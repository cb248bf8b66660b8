SELECT platform, time_bucket(INTERVAL 5 MINUTE, attempted_at) AS window_start,
       count(*) FILTER (outcome = 'DELIVERED') AS sent, count(*) FILTER (outcome != 'DELIVERED') AS failed,
       failed / count(*) AS failure_rate, failed * 20 > count(*) AS failure_alert,
       failed * 100 > count(*) AS delivery_alert
FROM push_attempts
GROUP BY platform, window_start
