WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY partition_no, record_key) AS key_records,
           count(DISTINCT partition_no) OVER (PARTITION BY record_key) AS key_partitions
    FROM topic_records
)
SELECT partition_no, count(*) AS records, coalesce(sum(octet_length(record_value)), 0)::BIGINT AS bytes,
       count(DISTINCT record_key) AS keys, count(DISTINCT record_key) FILTER (key_partitions > 1) AS split_keys,
       first(record_key ORDER BY key_records DESC, record_key NULLS FIRST) AS heaviest_key,
       max(key_records) / count(*) AS heaviest_key_share
FROM counted
GROUP BY partition_no
