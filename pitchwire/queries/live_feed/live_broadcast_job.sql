-- uses: first_copies, subscription_changes
SELECT event_id, client_id, match_id, event_type, sequence_number, sent_at
FROM first_copies JOIN subscription_changes USING (match_id)
WHERE acted_at <= sent_at
GROUP BY ALL
HAVING sum(change) = 1
