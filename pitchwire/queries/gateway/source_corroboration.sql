-- uses: signal_fusion
WITH contributions AS (
    SELECT first_signal_id, gateway_id, source, count(*) AS sent,
           min(date_sub('millisecond', opened_at, signal_at)) AS lag_ms
    FROM grouped_signals
    GROUP BY ALL
)
SELECT gateway_id, source, sum(sent)::BIGINT AS signals, count(*) AS events,
       count(*) FILTER (len(sources) >= 2) AS corroborated, corroborated / count(*) AS corroborated_share,
       avg(lag_ms) AS mean_lag_ms
FROM contributions JOIN signal_fusion USING (first_signal_id)
GROUP BY gateway_id, source
