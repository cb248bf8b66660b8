-- uses: candidates
SELECT match_id, count(DISTINCT user_id) AS users, count(*) AS candidates, count(*) FILTER (nth <= 10) AS sent,
       count(*) FILTER (nth > 10) AS suppressed, count(*) FILTER (nth = 11) AS throttled_users
FROM candidates
GROUP BY match_id
