-- uses: first_copies
WITH timed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, published_at) AS window_start,
           date_sub('millisecond', received_at, published_at) AS ms,
           unnest([0, 1, 5, 10, 25, 50, 100, 250, 500]) AS low, unnest([1, 5, 10, 25, 50, 100, 250, 500, 1000]) AS high
    FROM first_copies
    WHERE published_at IS NOT NULL
), buckets AS (
    SELECT window_start, low, high, count(*) AS events, count(*) FILTER (low > 0 AND ms <= low) AS below,
           count(*) FILTER (ms <= high) AS through, unnest([50, 95, 99]) AS "percent"
    FROM timed
    GROUP BY window_start, low, high
)
SELECT window_start, "percent", events,
       coalesce(first(low + (high - low) * ("percent" * events / 100 - below) / (through - below) ORDER BY low)
                    FILTER (through * 100 >= "percent" * events AND through > below), 1000) AS estimate_ms
FROM buckets
WHERE through > below OR low = 0
GROUP BY ALL
