-- uses: grouped_signals
WITH ranked AS (
    SELECT *, CASE WHEN source IN ('OPTA', 'VAR') THEN 0 WHEN source = 'MANUAL_OPERATOR' THEN 1
                   WHEN source = 'REFEREE_COMMS' THEN 2 WHEN source = 'HAWK_EYE' THEN 3 ELSE 4 END AS source_rank
    FROM grouped_signals
), fused AS (
    SELECT first_signal_id, match_id, category, match_minute, opened_at,
           first(struct_pack(signal_id, event_type, source, operator_id) ORDER BY source_rank, place) AS best,
           max(confidence) AS confidence, list_sort(list(DISTINCT source)) AS sources, count(*) AS signals
    FROM ranked
    GROUP BY ALL
)
SELECT first_signal_id,
       printf('%012x7%03x8%015x', epoch_us(opened_at) // 1000, epoch_us(opened_at) % 1000 * 4 + 2,
              first_signal_id)::UUID::VARCHAR AS event_id,
       concat_ws('-', 'corr', event_id[:8], lower(category), match_minute) AS correlation_id,
       match_id, match_minute, best.event_type AS event_type, opened_at AS occurred_at,
       best.signal_id AS primary_signal_id, best.source AS source_system, best.operator_id AS operator_id,
       confidence, sources, signals,
       CASE WHEN confidence >= 0.8 THEN 'HIGH_CONFIDENCE' WHEN len(sources) >= 2 THEN 'MULTI_SOURCE'
            ELSE 'EXPIRED' END AS emit_reason
FROM fused
