-- uses: first_copies
SELECT action_id, event_id, client_id, match_id, sequence_number,
       row_number() OVER (PARTITION BY action_id ORDER BY sequence_number, event_id) AS replay_no
FROM socket_actions JOIN first_copies USING (match_id)
WHERE action = 'connect' AND sequence_number > last_sequence AND sent_at < acted_at
