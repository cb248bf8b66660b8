-- Fused events with the data of their primary signal.
-- uses: signal_fusion
SELECT signal_fusion.*, if(json_type(payload, '$.data') = 'OBJECT', payload -> '$.data', '{}'::JSON) AS data
FROM signal_fusion JOIN signals ON signal_id = primary_signal_id
