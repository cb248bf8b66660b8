-- One row per event type and field; a null type stands for all. A star marks a required field, and a kind is a
-- JSON type, a shape, or the allowed strings separated by bars.
WITH shapes(kind, members) AS (VALUES
    ('person', ['player_id string', 'name string', 'jersey_number integer']),
    ('player', ['player_id string', 'name string', 'jersey_number integer', 'position string']),
    ('assist', ['player_id string', 'name string', 'assist_type PASS|CROSS|THROUGH_BALL|CORNER|FREE_KICK|THROW_IN']),
    ('club', ['team_id string', 'name string']),
    ('team', ['team_id string', 'name string', 'side HOME|AWAY']),
    ('score', ['home integer', 'away integer']),
    ('point', ['x number', 'y number']),
    ('competition', ['id string', 'name string', 'matchday integer']),
    ('source', ['system HAWK_EYE|OPTA|REFEREE_COMMS|MANUAL_OPERATOR|VAR', 'operator_id string', 'confidence number',
                'stadium_gateway_id string']),
    ('metadata', ['idempotency_key string', 'correlation_id string', 'causation_id string', 'ttl_seconds integer'])
), payloads(event_types, members) AS (VALUES
    (['GOAL_SCORED'],
     ['scorer* player', 'team* team', 'match_minute* integer', 'score_after* score', 'assist assist',
      'match_period period', 'added_time integer', 'goal_type OPEN_PLAY|PENALTY|FREE_KICK|HEADER|OWN_GOAL|CORNER',
      'body_part RIGHT_FOOT|LEFT_FOOT|HEAD|OTHER', 'coordinates point', 'expected_goals number',
      'var_reviewed boolean', 'var_decision CONFIRMED|DISALLOWED', 'video_clip_url string']),
    (['GOAL_DISALLOWED'],
     ['original_goal_event_id* string', 'team* team', 'reason* OFFSIDE|FOUL|HANDBALL|ENCROACHMENT|OTHER',
      'scorer person', 'var_replay_url string', 'match_minute integer', 'match_period period',
      'score_reverted_to score']),
    (['PENALTY_AWARDED'],
     ['fouled_player* person', 'team_awarded* team', 'match_minute* integer', 'reason* FOUL|HANDBALL|OTHER',
      'fouling_player person', 'match_period period', 'added_time integer', 'var_reviewed boolean',
      'coordinates point']),
    (['YELLOW_CARD'],
     ['player* player', 'team* team', 'match_minute* integer',
      'reason* FOUL|UNSPORTING_BEHAVIOUR|DISSENT|TIME_WASTING|SIMULATION|ENCROACHMENT|OTHER', 'match_period period',
      'added_time integer', 'is_second_yellow boolean', 'coordinates point']),
    (['RED_CARD'],
     ['player* player', 'team* team', 'match_minute* integer', 'card_type* STRAIGHT_RED|SECOND_YELLOW',
      'reason* SERIOUS_FOUL_PLAY|VIOLENT_CONDUCT|SPITTING|DENYING_GOAL_OPPORTUNITY_HANDBALL|'
          || 'DENYING_GOAL_OPPORTUNITY_FOUL|OFFENSIVE_LANGUAGE|SECOND_YELLOW|OTHER',
      'match_period period', 'added_time integer', 'coordinates point']),
    (['SUBSTITUTION'],
     ['player_in* player', 'player_out* player', 'team* team', 'match_minute* integer', 'match_period period',
      'added_time integer', 'reason TACTICAL|INJURY|CONCUSSION_PROTOCOL']),
    (['VAR_REVIEW_STARTED', 'VAR_DECISION'],
     ['review_type* GOAL|PENALTY|RED_CARD|MISTAKEN_IDENTITY', 'match_minute* integer', 'original_event_id string',
      'decision CONFIRMED|OVERTURNED|PENALTY_AWARDED|PENALTY_CANCELLED', 'match_period period',
      'review_duration_seconds integer', 'on_field_review boolean']),
    (['KICK_OFF', 'HALF_TIME', 'FULL_TIME', 'INJURY_STOPPAGE', 'MATCH_ABANDONED'],
     ['match_minute* integer', 'match_period period|PRE_MATCH|HALF_TIME_BREAK|PENALTIES|POST_MATCH',
      'added_time integer', 'current_score score', 'home_team club', 'away_team club',
      'abandon_reason WEATHER|CROWD_TROUBLE|FLOODLIGHT_FAILURE|PLAYER_ILLNESS|OTHER',
      'stoppage_reason INJURY|HEAD_INJURY|MEDICAL_EMERGENCY|CROWD_INCIDENT|OTHER'])
), typed_payloads AS (
    SELECT unnest(event_types) AS event_type, members FROM payloads
), written AS (
    SELECT NULL AS event_type, '$.' || unnest([
        'event_id* string', 'event_version* integer', 'match_id* string', 'occurred_at* string',
        'received_at* string', 'published_at string', 'sequence_number integer', 'competition competition',
        'source source', 'metadata metadata',
        'event_type* PENALTY_MISSED|OFFSIDE|CORNER_KICK|FREE_KICK|'
            || (SELECT string_agg(event_type, '|') FROM typed_payloads)]) AS member
    UNION ALL SELECT event_type, '$.data* object' FROM typed_payloads
    UNION ALL SELECT event_type, '$.data.' || unnest(members) FROM typed_payloads
), expanded AS (
    SELECT * FROM written
    UNION ALL
    SELECT event_type, rtrim(split_part(member, ' ', 1), '*') || '.' || unnest(members)
    FROM written JOIN shapes ON kind = split_part(member, ' ', 2)
)
SELECT event_type, rtrim(split_part(member, ' ', 1), '*') AS path, contains(member, '*') AS required,
       replace(split_part(member, ' ', 2), 'period', 'FIRST_HALF|SECOND_HALF|FIRST_EXTRA|SECOND_EXTRA') AS kind
FROM expanded
