"""Event types and the match state transitions they trigger."""

# All event types in the feed, in Avro enum order.
EVENT_TYPES = (
    "GOAL_SCORED",
    "GOAL_DISALLOWED",
    "PENALTY_AWARDED",
    "PENALTY_MISSED",
    "YELLOW_CARD",
    "RED_CARD",
    "SUBSTITUTION",
    "VAR_REVIEW_STARTED",
    "VAR_DECISION",
    "OFFSIDE",
    "CORNER_KICK",
    "FREE_KICK",
    "HALF_TIME",
    "FULL_TIME",
    "KICK_OFF",
    "INJURY_STOPPAGE",
    "MATCH_ABANDONED",
)

GOAL_TYPES = ("GOAL_SCORED", "GOAL_DISALLOWED")
CARD_TYPES = ("YELLOW_CARD", "RED_CARD")
SHOT_TYPES = ("GOAL_SCORED", "PENALTY_MISSED")
ATTACK_TYPES = (
    "GOAL_SCORED",
    "PENALTY_AWARDED",
    "PENALTY_MISSED",
    "CORNER_KICK",
    "FREE_KICK",
)

# Maps each side's column prefix to its payload value.
SIDES = {"home": "HOME", "away": "AWAY"}

# The initial match period, and period transitions by event type.
INITIAL_PERIOD = "PRE_MATCH"
PERIOD_TRANSITIONS = {
    "KICK_OFF": "FIRST_HALF",
    "HALF_TIME": "HALF_TIME_BREAK",
    "FULL_TIME": "POST_MATCH",
}

# Valid match statuses, and status transitions by lifecycle event type.
MATCH_STATUSES = (
    "SCHEDULED",
    "LIVE",
    "HALF_TIME",
    "FINISHED",
    "ABANDONED",
    "POSTPONED",
)
STATUS_TRANSITIONS = {
    "KICK_OFF": "LIVE",
    "HALF_TIME": "HALF_TIME",
    "FULL_TIME": "FINISHED",
    "MATCH_ABANDONED": "ABANDONED",
}

# Payload objects that identify a player.
PLAYER_ROLES = (
    "scorer",
    "assist",
    "player",
    "fouled_player",
    "fouling_player",
    "player_in",
    "player_out",
)

# Event time to live, unless overridden in the event's metadata.
DEFAULT_TTL_SECONDS = 300

# Coordinates range from 0 to 100 on both axes, with the opponent's goal at (100, 50).
PITCH_LENGTH_M = 105.0
PITCH_WIDTH_M = 68.0
GOAL_WIDTH_M = 7.32
GOAL_HEIGHT_M = 2.44
